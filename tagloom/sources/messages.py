"""Landed broker messages: a fixed-schema scan, batch or stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .tables import SCHEMAS


def read_messages(spark: SparkSession, path: str, stream: bool = False, max_files: int | None = None) -> DataFrame:
    """All four columns unchanged; malformed rows pass through for later stages."""
    if stream:
        reader = spark.readStream.schema(SCHEMAS["spb_messages"])
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.parquet(path)
    return spark.read.schema(SCHEMAS["spb_messages"]).parquet(path)
