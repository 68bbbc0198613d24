"""Jobs over landed broker messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import aliases as A, messages as M
from ..session import new_output_dir
from ..sources.messages import read_messages as scan_messages
from ..sources.store import write_once
from ..sources.tables import table_path


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return scan_messages(spark, table_path(folder, "spb_messages"))


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Landed messages with their fixed schema, every row unchanged."""
    return _messages(spark, folder)


def filter_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Node and device births, by subscription pattern."""
    return M.filter_topics(_messages(spark, folder).select("msg_id", "topic"))


def parse_topics(spark: SparkSession, folder: str) -> DataFrame:
    return M.parse_topics(_messages(spark, folder).select("msg_id", "topic")).drop("topic")


def decode_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return M.decode_payloads(_messages(spark, folder))


def project_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return M.project_metrics(_messages(spark, folder))


def explode_datasets(spark: SparkSession, folder: str) -> DataFrame:
    return M.explode_datasets(M.metric_rows(M.decode_chunks(_messages(spark, folder))))


def explode_properties(spark: SparkSession, folder: str) -> DataFrame:
    return M.explode_properties(M.metric_rows(M.decode_chunks(_messages(spark, folder))))


def extract_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    return M.extract_dimensions(M.decode_chunks(_messages(spark, folder)))


def gate_frames(spark: SparkSession, folder: str) -> DataFrame:
    messages = _messages(spark, folder)
    return M.gate_frames(M.frames(messages), M.parse_topics(messages)).select(
        "msg_id", "accepted", "reject_reason", "device_path")


def device_paths(spark: SparkSession, folder: str) -> DataFrame:
    return M.device_paths(_messages(spark, folder))


def build_alias_registry(spark: SparkSession, folder: str) -> DataFrame:
    reg = A.build_alias_registry(A.topic_metrics(_messages(spark, folder)))
    return reg.select("group_id", "edge", "device", "alias", "name", "datatype", "msg_id")


def _metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded metric rows with topic parts, written once for the several passes of
    alias resolution (plain rows, uses, two interval sides)."""
    columns = ("msg_id", "pos", "name", "alias", "received_at", "group_id", "msg_type", "edge", "device")
    return write_once(A.topic_metrics(_messages(spark, folder)).select(*columns), new_output_dir(spark, "metric_rows"))


def resolve_aliases(spark: SparkSession, folder: str) -> DataFrame:
    res = A.resolve_aliases(_metrics(spark, folder))
    return res.select("msg_id", "pos", F.col("resolved_name").alias("name"), "miss")


def _requests(spark: SparkSession, folder: str, throttle: int = 60):
    """Uses of unknown aliases, and the requests that they lead to."""
    misses = write_once(A.resolve_aliases(_metrics(spark, folder)).filter("miss"), new_output_dir(spark, "alias_misses"))
    return misses, A.rebirth_requests(misses, throttle)


def rebirth_requests(spark: SparkSession, folder: str) -> DataFrame:
    return _requests(spark, folder)[1]


def alias_miss_report(spark: SparkSession, folder: str) -> DataFrame:
    res, reqs = _requests(spark, folder)
    return A.alias_miss_report(res, reqs)


# Reference SQL (DuckDB, over views named after the tables) for the topic
# jobs; tests compare the jobs with it.
READ_MESSAGES_SQL = """
SELECT msg_id, received_at, topic, payload FROM spb_messages
"""

PARSE_TOPICS_SQL = """
WITH p AS (SELECT msg_id, string_split(topic, '/') AS parts FROM spb_messages),
r AS (SELECT *, CASE WHEN len(parts) < 4 THEN 'too_few_parts'
                     WHEN lower(parts[1]) <> 'spbv1.0' THEN 'bad_prefix' END AS reject_reason FROM p)
SELECT msg_id,
       CASE WHEN reject_reason IS NULL THEN parts[2] END AS group_id,
       CASE WHEN reject_reason IS NULL THEN upper(parts[3]) END AS msg_type,
       CASE WHEN reject_reason IS NULL THEN parts[4] END AS edge,
       CASE WHEN reject_reason IS NULL AND len(parts) >= 5 THEN parts[5] END AS device,
       reject_reason
FROM r
"""

FILTER_TOPICS_SQL = """
SELECT msg_id, topic FROM spb_messages
WHERE regexp_full_match(topic, 'spBv1\\.0/[^/]*/NBIRTH(/.*)?')
   OR regexp_full_match(topic, 'spBv1\\.0/[^/]*/DBIRTH(/.*)?')
"""
