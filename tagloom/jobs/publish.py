"""Jobs over landed diff payloads and delivery outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import publish as P
from ..session import new_output_dir
from ..sources.store import write_once
from ..sources.tables import read_table

# Send time used by the registered jobs, so their output is reproducible.
SEND_AT = "2026-03-16 00:00:00"


def _diffs(spark, folder):
    return P.normalize_diffs(read_table(spark, folder, "diff_payloads"))


def normalize_diffs(spark: SparkSession, folder: str) -> DataFrame:
    return _diffs(spark, folder)


def encode_entries(spark: SparkSession, folder: str, at=SEND_AT) -> DataFrame:
    return P.encode_entries(_diffs(spark, folder), at=at).drop("writer")


def assign_batches(spark: SparkSession, folder: str, max_tags: int = 100) -> DataFrame:
    return P.assign_batches(_diffs(spark, folder), max_tags)


def build_requests(spark: SparkSession, folder: str) -> DataFrame:
    diffs = write_once(_diffs(spark, folder), new_output_dir(spark, "normalized_diffs"))
    return P.build_requests(P.encode_entries(diffs, at=SEND_AT), P.assign_batches(diffs))


def split_requests(spark: SparkSession, folder: str, max_bytes: int = 2_000) -> DataFrame:
    """Which part of its batch carries each diff when bodies may have ``max_bytes``.
    Diffs that are too large alone are written as dead letters."""
    diffs = _diffs(spark, folder)
    out = new_output_dir(spark, "split_requests")
    P.split_requests(P.encode_entries(diffs, at=SEND_AT), P.assign_batches(diffs), max_bytes=max_bytes).write.parquet(
        f"{out}/parts")
    parts = spark.read.parquet(f"{out}/parts")
    parts.filter("status = 'oversize'").select("payload_id", "lane", "batch_no").write.parquet(f"{out}/dead_letters")
    return parts.select("payload_id", "lane", "batch_no", "part_no", "status")


def route_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome per request; dead letters (one per diff) are written alongside."""
    batches = P.assign_batches(_diffs(spark, folder))
    routed = P.route_outcomes(read_table(spark, folder, "send_outcomes"), batches)
    out = new_output_dir(spark, "route_outcomes")
    routed.write.parquet(f"{out}/outcomes")
    routed = spark.read.parquet(f"{out}/outcomes")
    P.dead_letters(routed, batches).write.parquet(f"{out}/dead_letters")
    return routed


def deliver_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run delivery of every request body.  Batches that are too large are cut,
    so that only a diff too large alone is left out; such diffs are dead letters."""
    out = new_output_dir(spark, "deliver_requests")
    diffs = write_once(_diffs(spark, folder).filter("reject_reason IS NULL"), f"{out}/diffs")
    entries, max_tags = P.encode_entries(diffs, at=SEND_AT), 100
    parts = write_once(P.split_requests(entries, P.assign_batches(diffs, max_tags)), f"{out}/parts")
    write_once(parts.filter("status = 'oversize'").select("payload_id", "lane", "batch_no"), f"{out}/dead_letters")
    sent = parts.filter("status = 'sent'").withColumn("batch_no", F.col("batch_no") * max_tags + F.col("part_no"))
    return write_once(P.deliver_requests(P.build_requests(entries, sent), P.accept_all), f"{out}/outcomes")
