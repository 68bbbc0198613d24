"""Jobs over the change log and landed diff events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import tagid
from ..operators import changes as C
from ..session import new_output_dir
from ..sources.store import write_once
from ..sources.tables import read_table


def _events(spark, folder):
    return read_table(spark, folder, "diff_events")


def decode_changes(spark: SparkSession, folder: str) -> DataFrame:
    return C.decode_changes(read_table(spark, folder, "change_log"))


def key_changes(spark: SparkSession, folder: str) -> DataFrame:
    return C.key_changes(C.decode_changes(read_table(spark, folder, "change_log"))).select(
        "lsn", "pos", "kind", "relation", "metric_id")


def enrich_changes(spark: SparkSession, folder: str) -> DataFrame:
    keyed = C.key_changes(C.decode_changes(read_table(spark, folder, "change_log")))
    ev = C.enrich_changes(keyed, read_table(spark, folder, "metrics"), read_table(spark, folder, "metric_versions"))
    return ev.drop("commit_ts")


def dedupe_events(spark: SparkSession, folder: str) -> DataFrame:
    return C.dedupe_events(_events(spark, folder))


def accumulate_diffs(spark: SparkSession, folder: str) -> DataFrame:
    return C.accumulate_diffs(C.dedupe_events(_events(spark, folder)))


def debounce(spark: SparkSession, folder: str) -> DataFrame:
    return C.debounce(C.dedupe_events(_events(spark, folder)))


def build_diff_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads of all bursts, landed for delivery."""
    payloads = C.build_diff_payloads(C.dedupe_events(_events(spark, folder)))
    return write_once(payloads, new_output_dir(spark, "build_diff_payloads")).drop("actors", "timestamps")


def burst_profile(spark: SparkSession, folder: str) -> DataFrame:
    return C.burst_profile(C.dedupe_events(_events(spark, folder)))


def tag_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return C.tag_collisions(_events(spark, folder))


def tag_ids(spark: SparkSession, folder: str) -> DataFrame:
    m = read_table(spark, folder, "metrics")
    return m.select("metric_id", tagid.tag_id_struct(F.col("uns_path")).alias("t")).select("metric_id", "t.*")


# Reference SQL (DuckDB, over views named after the tables) for the change
# jobs with a fixed result; tests compare the jobs with it.  Gap: 180 s.
DEDUPE_EVENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, lsn, pos) AS rn FROM diff_events)
WHERE rn = 1
"""

DEBOUNCE_SQL = """
WITH ev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, lsn, pos) AS rn FROM diff_events)
  WHERE rn = 1),
b AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(arrived_at) - epoch_us(prev) >= 180000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY uns_path ORDER BY arrived_at, lsn, pos ROWS UNBOUNDED PRECEDING) AS burst
  FROM (SELECT *, lag(arrived_at) OVER (PARTITION BY uns_path ORDER BY arrived_at, lsn, pos) AS prev FROM ev)),
head AS (
  SELECT uns_path, burst, min(arrived_at) AS first_seen, max(arrived_at) AS last_update, max(version) AS version,
         arg_max(actor, (arrived_at, lsn, pos)) FILTER (WHERE actor <> '') AS actor,
         list_sort(list(DISTINCT event_id)) AS event_ids
  FROM b GROUP BY uns_path, burst),
ch AS (
  SELECT uns_path, burst, arrived_at, lsn, pos, generate_subscripts(changes, 1) AS i, unnest(changes) AS c FROM b),
per_key AS (
  SELECT uns_path, burst, c.key AS key, arg_max(c.json, (arrived_at, lsn, pos)) AS json,
         min((arrived_at, lsn, pos, i)) AS first
  FROM ch GROUP BY uns_path, burst, c.key),
chg AS (
  SELECT uns_path, burst, list({'key': key, 'json': json} ORDER BY first) AS changes FROM per_key
  GROUP BY uns_path, burst)
SELECT h.uns_path, h.first_seen, h.last_update, h.version, h.actor, h.event_ids,
       CASE WHEN chg.changes IS NULL THEN [] ELSE chg.changes END AS changes
FROM head h LEFT JOIN chg USING (uns_path, burst)
"""

BURST_PROFILE_SQL = """
WITH ev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, lsn, pos) AS rn FROM diff_events)
  WHERE rn = 1),
b AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(arrived_at) - epoch_us(prev) >= 180000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY uns_path ORDER BY arrived_at, lsn, pos ROWS UNBOUNDED PRECEDING) AS burst
  FROM (SELECT *, lag(arrived_at) OVER (PARTITION BY uns_path ORDER BY arrived_at, lsn, pos) AS prev FROM ev))
, per AS (
  SELECT uns_path, burst, count(*) AS n, epoch_us(max(arrived_at)) - epoch_us(min(arrived_at)) AS span_us
  FROM b GROUP BY uns_path, burst)
SELECT uns_path, count(*) AS bursts, sum(n) AS events, max(n) AS max_burst_events,
       max(span_us) / 1000000.0 AS max_span_seconds
FROM per GROUP BY uns_path
"""

ACCUMULATE_DIFFS_SQL = """
WITH ev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, lsn, pos) AS rn FROM diff_events)
  WHERE rn = 1),
o AS (SELECT *, row_number() OVER (PARTITION BY uns_path ORDER BY version, arrived_at, lsn, pos) AS k FROM ev),
trail AS (
  SELECT uns_path, list(version ORDER BY k) AS versions, list(actor ORDER BY k) AS actors,
         list(changed_at ORDER BY k) AS timestamps, count(*) AS n
  FROM o GROUP BY uns_path),
ch AS (SELECT uns_path, k, arrived_at, lsn, pos, generate_subscripts(changes, 1) AS i, unnest(changes) AS c FROM o),
per_key AS (
  SELECT uns_path, c.key AS key, arg_max(c.json, k) AS json, min((arrived_at, lsn, pos, i)) AS first
  FROM ch GROUP BY uns_path, c.key),
chg AS (SELECT uns_path, list({'key': key, 'json': json} ORDER BY first) AS changes FROM per_key GROUP BY uns_path)
SELECT t.uns_path, t.versions, t.versions[-1] AS latest_version,
       CASE WHEN t.n > 1 THEN t.versions[-2] END AS previous_version, t.actors[-1] AS latest_actor, t.actors,
       t.timestamps, CASE WHEN chg.changes IS NULL THEN [] ELSE chg.changes END AS changes
FROM trail t LEFT JOIN chg USING (uns_path)
"""

BUILD_DIFF_PAYLOADS_SQL = """
WITH ev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, lsn, pos) AS rn FROM diff_events)
  WHERE rn = 1),
b AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(arrived_at) - epoch_us(prev) >= 180000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY uns_path ORDER BY arrived_at, lsn, pos ROWS UNBOUNDED PRECEDING) AS burst
  FROM (SELECT *, lag(arrived_at) OVER (PARTITION BY uns_path ORDER BY arrived_at, lsn, pos) AS prev FROM ev)),
o AS (SELECT *, row_number() OVER (PARTITION BY uns_path, burst ORDER BY version, arrived_at, lsn, pos) AS k FROM b),
trail AS (
  SELECT uns_path, burst, list(version ORDER BY k) AS versions, list(actor ORDER BY k) AS actors, count(*) AS n,
         min(arrived_at) AS first_seen, max(arrived_at) AS last_update,
         list_sort(list(DISTINCT event_id)) AS event_ids,
         arg_max(changed_at, (arrived_at, lsn, pos)) AS last_changed_at
  FROM o GROUP BY uns_path, burst),
ch AS (SELECT uns_path, burst, k, arrived_at, lsn, pos, generate_subscripts(changes, 1) AS i, unnest(changes) AS c
       FROM o),
per_key AS (
  SELECT uns_path, burst, c.key AS key, arg_max(c.json, k) AS json, min((arrived_at, lsn, pos, i)) AS first
  FROM ch GROUP BY uns_path, burst, c.key),
chg AS (SELECT uns_path, burst, list({'key': key, 'json': json} ORDER BY first) AS changes FROM per_key
        GROUP BY uns_path, burst)
SELECT t.uns_path, t.first_seen, t.last_update, t.versions, t.versions[-1] AS latest_version,
       CASE WHEN t.n > 1 THEN t.versions[-2] END AS previous_version, t.actors[-1] AS latest_actor, t.event_ids,
       CASE WHEN chg.changes IS NULL THEN [] ELSE chg.changes END AS changes,
       (epoch_us(t.last_update) - epoch_us(t.first_seen)) / 1000000.0 AS span_seconds,
       CASE WHEN epoch_us(t.last_changed_at) % 1000000 = 0
            THEN strftime(t.last_changed_at::TIMESTAMP, '%Y-%m-%dT%H:%M:%SZ')
            ELSE strftime(t.last_changed_at::TIMESTAMP, '%Y-%m-%dT%H:%M:%S.%fZ') END AS changed_at_text
FROM trail t LEFT JOIN chg USING (uns_path, burst)
"""
