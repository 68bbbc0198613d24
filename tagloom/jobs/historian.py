"""Jobs that compare the catalog with the historian, and that repair what it lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import changes as CH, historian as HI
from ..session import new_output_dir
from ..sources.store import write_once
from ..sources.tables import read_table
from .publish import SEND_AT


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def catalog_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Tags that are missing on the historian, stale or extra there."""
    metrics, properties, bodies, attempts = _tables(
        spark, folder, "metrics", "metric_properties", "request_bodies", "request_attempts")
    held = write_once(HI.held_entries(bodies, attempts), new_output_dir(spark, "catalog_parity"))
    return HI.catalog_parity(metrics, properties, held)


def backfill_catalog(spark: SparkSession, folder: str, max_tags: int = 100, max_bytes: int = 1_000_000) -> DataFrame:
    """Requests that send every stored property to the historian, whatever it holds."""
    return HI.backfill_catalog(*_tables(spark, folder, "metrics", "metric_properties"),
                               new_output_dir(spark, "backfill_catalog"), SEND_AT, max_tags, max_bytes)


def preview_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Values on the historian that the next change sync would add or change."""
    log, metrics, versions, bodies, attempts = _tables(
        spark, folder, "change_log", "metrics", "metric_versions", "request_bodies", "request_attempts")
    return HI.preview_sync(CH.key_changes(CH.decode_changes(log)), metrics, versions, HI.held_entries(bodies, attempts))


def replay_window(spark: SparkSession, folder: str, start="2026-02-09 00:00:00", end="2026-03-09 00:00:00",
                  gap: int = 86_400) -> DataFrame:
    """Diff payloads of a time window, rebuilt from the stored versions and landed for delivery."""
    payloads = HI.replay_window(*_tables(spark, folder, "metrics", "metric_versions"), start, end, gap)
    return write_once(payloads, new_output_dir(spark, "replay_window"))


def dead_letter_backlog(spark: SparkSession, folder: str, now=None, ttl: int = HI.WEEK) -> DataFrame:
    """Dead letters that no later attempt has delivered."""
    return HI.dead_letter_backlog(*_tables(spark, folder, "request_bodies", "request_diffs", "request_attempts"), now, ttl)


def replay_dead_letters(spark: SparkSession, folder: str, now=None, ttl: int = HI.WEEK) -> DataFrame:
    """Requests that resend what dead requests never delivered, without values that were replaced since."""
    out = new_output_dir(spark, "replay_dead_letters")
    lost = write_once(HI.undelivered_values(
        *_tables(spark, folder, "request_bodies", "request_diffs", "request_attempts"), now, ttl), f"{out}/values")
    numbers = HI.pack_tags(lost, out, SEND_AT).withColumnRenamed("request_no", "replay_no")
    return lost.join(numbers, "tag_id").select("tag_id", "key", "value_json", "request_id", "replay_no")


def delivery_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, how long queued diffs took to reach the historian."""
    return HI.delivery_latency(*_tables(spark, folder, "request_diffs", "request_attempts"))
