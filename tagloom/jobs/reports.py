"""Report jobs over the catalog and the landed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import history as H, messages as M, reports as R
from ..session import new_output_dir
from ..sources.messages import read_messages
from ..sources.store import write_once
from ..sources.tables import Catalog, read_table, table_path


def lookup_properties(spark: SparkSession, folder: str, key=None, metric_ids=None) -> DataFrame:
    return R.lookup_properties(read_table(spark, folder, "metric_properties"), read_table(spark, folder, "metrics"),
                               key, metric_ids)


def list_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return R.list_catalog(read_table(spark, folder, "devices"), read_table(spark, folder, "metrics"))


def metric_history(spark: SparkSession, folder: str, metric_ids=None) -> DataFrame:
    return R.metric_history(read_table(spark, folder, "metric_versions"),
                            read_table(spark, folder, "metric_path_lineage"), metric_ids)


def property_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    return R.property_type_profile(read_table(spark, folder, "metric_properties"))


def _message_stages(spark, folder):
    msgs = read_messages(spark, table_path(folder, "spb_messages"))
    parsed = M.parse_topics(msgs)
    dec = write_once(M.decode_chunks(parsed.filter(F.col("reject_reason").isNull())),
                     new_output_dir(spark, "decoded_messages"))
    return msgs, parsed.drop("payload"), dec


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    msgs, parsed, dec = _message_stages(spark, folder)
    headers = dec.filter(F.col("chunk") == 0).select("msg_id", "ok")
    gated = M.gate_frames(M.frames(msgs, dec))
    return R.reject_summary(parsed, headers, gated)


def arrival_lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    _, parsed, dec = _message_stages(spark, folder)
    headers = dec.filter(F.col("chunk") == 0).select("msg_id", "ok", "payload_ts")
    return R.arrival_lag_percentiles(parsed, headers)


def dimension_drift(spark: SparkSession, folder: str) -> DataFrame:
    msgs, _, dec = _message_stages(spark, folder)
    gated = M.gate_frames(M.frames(msgs, dec))
    return R.dimension_drift(gated, read_table(spark, folder, "devices"))


def version_rate_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per metric update rates from the version trail (see the operator)."""
    return R.version_rate_profile(read_table(spark, folder, "metric_versions"), read_table(spark, folder, "metrics"))


def property_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which value each property held from when to when, and who set it."""
    return H.property_history(read_table(spark, folder, "metric_versions"))


def archive_versions(spark: SparkSession, folder: str, before="2026-03-09 00:00:00") -> DataFrame:
    """Split the version log into an archive and a log that still has all that is in
    use, and show where each version went."""
    out = new_output_dir(spark, "archive_versions")
    marked = H.archivable(read_table(spark, folder, "metric_versions"), before)
    marked.withColumn("part", F.when(F.col("archived"), "archive").otherwise("log")).write.partitionBy("part").parquet(out)
    return spark.read.parquet(out).select("version_id", "metric_id", "archived")


def cascade_delete(spark: SparkSession, folder: str, device_ids=(), metric_ids=()) -> DataFrame:
    """Delete the given ids (none by default) and write the five tables without them."""
    cat = Catalog.read(spark, folder)
    kept = H.cascade_delete(cat, device_ids, metric_ids)
    out = new_output_dir(spark, "cascade_delete")
    new = Catalog(*(kept[t] for t in Catalog.TABLES)).write(out)
    counts = None
    for t in Catalog.TABLES:
        side = (getattr(cat, t).select(F.lit(t).alias("table_name"), F.lit(1).alias("before"), F.lit(0).alias("after"))
                .unionByName(getattr(new, t).select(F.lit(t).alias("table_name"), F.lit(0).alias("before"),
                                                    F.lit(1).alias("after"))))
        counts = side if counts is None else counts.unionByName(side)
    totals = counts.groupBy("table_name").agg(F.sum("before").alias("b"), F.sum("after").alias("a"))
    present = spark.createDataFrame([(t,) for t in Catalog.TABLES], "table_name string")
    return present.join(totals, "table_name", "left").select(
        "table_name", (F.coalesce("b", F.lit(0)) - F.coalesce("a", F.lit(0))).cast("bigint").alias("removed"),
        F.coalesce("a", F.lit(0)).cast("bigint").alias("remaining"))


# Reference SQL (DuckDB, over views named after the tables) stating what the
# report jobs above return; tests compare the jobs with it.
LOOKUP_PROPERTIES_SQL = """
SELECT p.metric_id, m.uns_path, p.key, p.type,
       CASE p.type WHEN 'int' THEN CAST(p.value_int AS VARCHAR)
                   WHEN 'long' THEN CAST(p.value_long AS VARCHAR)
                   WHEN 'float' THEN CAST(p.value_float AS VARCHAR)
                   WHEN 'double' THEN CAST(p.value_double AS VARCHAR)
                   WHEN 'boolean' THEN CASE WHEN p.value_bool THEN 'true' WHEN NOT p.value_bool THEN 'false' END
                   ELSE p.value_string END AS value_text
FROM metric_properties p JOIN metrics m USING (metric_id)
ORDER BY m.uns_path, p.key
"""

LIST_CATALOG_SQL = """
SELECT d.uns_path AS device_path, d.group_id, d.edge, d.device, m.name, m.uns_path, m.tag_id, m.datatype
FROM metrics m JOIN devices d USING (device_id)
ORDER BY device_path, m.uns_path
"""

METRIC_HISTORY_SQL = """
SELECT * FROM (
  SELECT metric_id, 'version' AS kind, version_id AS entry_id, changed_at, changed_by AS actor, diff AS detail
  FROM metric_versions
  UNION ALL
  SELECT metric_id, 'rename', lineage_id, changed_at, NULL, old_uns_path || ' -> ' || new_uns_path
  FROM metric_path_lineage)
ORDER BY changed_at DESC, entry_id DESC
"""

PROPERTY_TYPE_PROFILE_SQL = """
SELECT key, type, count(*) AS properties, count(DISTINCT metric_id) AS metrics,
       CAST(max(key_types) AS INTEGER) AS key_types
FROM (SELECT *, count(DISTINCT type) OVER (PARTITION BY key) AS key_types FROM metric_properties)
GROUP BY key, type
"""

VERSION_RATE_PROFILE_SQL = """
WITH v AS (SELECT metric_id, changed_at, diff FROM metric_versions),
peak AS (
  SELECT metric_id, max(n) AS peak_per_minute
  FROM (SELECT metric_id, date_trunc('minute', changed_at) AS m, count(*) AS n FROM v GROUP BY ALL)
  GROUP BY metric_id),
k AS (
  SELECT metric_id, count(DISTINCT key) AS changed_keys
  FROM (SELECT metric_id, unnest(json_keys(diff::JSON)) AS key FROM v
        WHERE json_valid(diff) AND json_type(diff::JSON) = 'OBJECT')
  GROUP BY metric_id),
p AS (SELECT metric_id, any_value(uns_path) AS uns_path FROM metrics GROUP BY metric_id)
SELECT t.metric_id, p.uns_path, t.versions, peak.peak_per_minute, coalesce(k.changed_keys, 0) AS changed_keys,
       t.first_change, t.last_change
FROM (SELECT metric_id, count(*) AS versions, min(changed_at) AS first_change, max(changed_at) AS last_change
      FROM v GROUP BY metric_id) t
JOIN peak USING (metric_id) LEFT JOIN k USING (metric_id) LEFT JOIN p USING (metric_id)
"""
