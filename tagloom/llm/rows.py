"""Helpers shared by the document operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from ..session import new_output_dir

#: Characters of text that a Python step turns into objects at a time.
SLICE_CHARS = 1 << 20
#: Spark's setting to remove the files of an exchange once its query has ended.
FREE_EXCHANGES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, with null texts as empty ones."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text"))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and read it back,
    so that later steps neither recompute it nor depend on live executors."""
    path = new_output_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged_by(df: DataFrame, column: str, name: str) -> DataFrame:
    """Like ``staged``, in buckets of ``column``: joining such tables on it moves no row.
    What the write exchanged is freed when it ends."""
    spark, table = df.sparkSession, f"{name}_{uuid.uuid4().hex}"
    # A task reads a whole bucket, so there are more of them than tasks that exchange rows.
    buckets, kept = 4 * int(spark.conf.get("spark.sql.shuffle.partitions")), spark.conf.get(FREE_EXCHANGES)
    spark.createDataFrame([], df.schema).write.option("compression", "zstd").option(
        "path", new_output_dir(spark, name)).bucketBy(buckets, column).sortBy(column).saveAsTable(table)
    spark.conf.set(FREE_EXCHANGES, "true")
    try:
        df.write.insertInto(table)
    finally:
        spark.conf.set(FREE_EXCHANGES, kept)
    written = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # its name alone; the files stay in the work folder
    return written


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = SLICE_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut Arrow batches into parts of about ``size`` bytes of text, at least one
    row each, with the texts of each part as Python strings."""
    for batch in batches:
        ends = pc.cumulative_sum(pc.binary_length(batch[column]).cast("int64")).to_numpy(
            zero_copy_only=False)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(ends.searchsorted(before + size, "right")))
            part = batch.slice(start, stop - start)
            yield part, part[column].to_pylist()
            start = stop


def plain_words(text: str) -> list[bytes]:
    """The words of a text for comparing documents: A-Z in lower case, and runs
    of digits, letters a-z and characters beyond ASCII."""
    return text.encode("utf-8", "surrogatepass").translate(_PLAIN).split()


_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
               for c in range(256))
