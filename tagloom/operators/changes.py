"""Change capture: decoding the change log, enriching changes into diff
events, and deduplicating, accumulating and debouncing those events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions import changes as CH, json as J
from ..functions.tagid import tag_id_struct
from ..functions.text import py_strip
from .history import has_entries, latest_versions

ARRIVAL = ("arrived_at", "lsn", "pos")


def decode_changes(log: DataFrame) -> DataFrame:
    """One row per change of every distinct lsn; invalid JSON gives one
    reject row with a null pos."""
    # Hash the log by lsn to the cluster's parallelism: the dedupe reuses that
    # partitioning, and the Python decoder after it runs in every task.
    parallelism = log.sparkSession.sparkContext.defaultParallelism
    distinct = (log.repartition(parallelism, "lsn").dropDuplicates(["lsn"])
                .select("lsn", "commit_ts", "data"))
    return distinct.mapInPandas(CH.decode_change_batches, CH.DECODED_DDL)


def _column_id(cols: Column) -> Column:
    hit = F.get(F.filter(cols, lambda c: c["name"] == "metric_id"), 0)
    return F.when(hit["value"].rlike(r"^\s*[+-]?\d+\s*$"), F.trim(hit["value"]).try_cast("bigint"))


def key_changes(decoded: DataFrame) -> DataFrame:
    """Metric id from the new columns, else the old ones; rows with neither dropped."""
    mid = F.coalesce(_column_id(F.col("columns")), _column_id(F.col("old_columns")))
    return (decoded.filter(~F.col("reject")).withColumn("metric_id", mid)
            .filter(F.col("metric_id").isNotNull()))


def enrich_changes(keyed: DataFrame, metrics: DataFrame, versions: DataFrame) -> DataFrame:
    """Diff events: identity from metrics and the newest version's diff.
    Changes lacking either are dropped.  ``event_id`` = ``{metric_id}:{version}``."""
    latest = latest_versions(versions)
    ident = metrics.select("metric_id", "uns_path", "tag_id")
    ev = keyed.join(ident, "metric_id").join(latest, "metric_id")
    return ev.select(
        "lsn", "pos", F.concat_ws(":", F.col("metric_id").cast("string"), F.col("version_id").cast("string"))
        .alias("event_id"), "metric_id", "uns_path", "tag_id", F.col("version_id").alias("version"),
        F.col("changed_by").alias("actor"), J.object_entries(F.col("diff")).alias("changes"), "changed_at",
        "commit_ts")


def version_events(keyed: DataFrame, metrics: DataFrame, versions: DataFrame) -> DataFrame:
    """Like ``enrich_changes``, with every version that has a non-empty diff
    instead of the newest one.  However often the log names a metric, its
    versions arrive once, with its first change.  On a stream they come with
    every change, and ``dedupe_events`` keeps the first."""
    at = F.struct("commit_ts", "lsn", "pos")
    named = (keyed.select("metric_id", at.alias("at")) if keyed.isStreaming
             else keyed.groupBy("metric_id").agg(F.min(at).alias("at")))
    full = versions.filter(has_entries(F.col("diff")))
    ev = named.join(metrics.select("metric_id", "uns_path", "tag_id"), "metric_id").join(full, "metric_id")
    return ev.select(
        "at.lsn", "at.pos", F.concat_ws(":", F.col("metric_id").cast("string"), F.col("version_id").cast("string"))
        .alias("event_id"), "metric_id", "uns_path", "tag_id", F.col("version_id").alias("version"),
        F.col("changed_by").alias("actor"), J.object_entries(F.col("diff")).alias("changes"), "changed_at",
        "at.commit_ts")


def dedupe_events(events: DataFrame) -> DataFrame:
    """The first arrival of every event_id, all columns as landed."""
    cols = [c for c in events.columns if c != "event_id"]
    first = events.groupBy("event_id").agg(F.min_by(F.struct(*cols), F.struct(*ARRIVAL)).alias("_e"))
    return first.select("event_id", "_e.*")


def _entries_by_key(events: DataFrame, group: list[str], winner: list[str]) -> DataFrame:
    """Per group and change key: the value of the event that is last by
    ``winner`` and the key's first-arrival position.  Keeps the merge to one
    row per key, so a long burst never materialises all its change lists."""
    ex = events.select(*group, *ARRIVAL, *[c for c in winner if c not in ARRIVAL],
                       F.posexplode("changes").alias("ci", "ch"))
    return ex.groupBy(*group, F.col("ch.key").alias("key")).agg(
        F.max_by(F.col("ch.json"), F.struct(*winner)).alias("json"),
        F.min(F.struct(*ARRIVAL, "ci")).alias("first"))


def _changes_of(entries: DataFrame, group: list[str]) -> DataFrame:
    return entries.groupBy(*group).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("first", "key", "json"))),
                    lambda e: F.struct(e["key"].alias("key"), e["json"].alias("json"))).alias("changes"))


def accumulate(events: DataFrame, group: list[str]) -> DataFrame:
    """Highest-version merge per group (rule: ties go to the later arrival)."""
    order = F.struct("version", *ARRIVAL)
    trail = events.groupBy(*group).agg(
        F.array_sort(F.collect_list(F.struct(order.alias("o"), "version", "actor", "changed_at"))).alias("_t"))
    trail = trail.select(
        *group,
        F.transform("_t", lambda x: x["version"]).alias("versions"),
        F.element_at("_t", -1)["version"].alias("latest_version"),
        F.when(F.size("_t") > 1, F.element_at("_t", -2)["version"]).alias("previous_version"),
        F.element_at("_t", -1)["actor"].alias("latest_actor"),
        F.transform("_t", lambda x: x["actor"]).alias("actors"),
        F.transform("_t", lambda x: x["changed_at"]).alias("timestamps"))
    changes = _changes_of(_entries_by_key(events, group, ["version", *ARRIVAL]), group)
    return trail.join(changes, group, "left").withColumn(
        "changes", F.coalesce("changes", F.array().cast(J.ENTRIES_DDL)))


def accumulate_diffs(deduped: DataFrame) -> DataFrame:
    return accumulate(deduped, ["uns_path"]).select(
        "uns_path", "versions", "latest_version", "previous_version", "latest_actor", "actors", "timestamps",
        "changes")


def with_bursts(events: DataFrame, gap: int = 180, bucket_seconds: int = 3600) -> DataFrame:
    """Adds ``first_seen``: a burst is a maximal run of a path's events, in
    arrival order, each less than ``gap`` seconds after the previous one.

    A path can hold a large share of all events, so the scan is split in
    two levels instead of one window over the whole path: events are
    ordered within (path, time bucket), and a per-bucket summary (one row
    per path and bucket) carries the open burst's start across bucket
    edges with a forward fill."""
    gap_us = gap * 1_000_000
    t = F.unix_micros("arrived_at")
    df = events.withColumn("_b", F.floor(t / F.lit(bucket_seconds * 1_000_000)))
    # Both passes over a bucket must see the same order, so ties on the
    # arrival columns are broken by the event id.
    total = [*ARRIVAL, "event_id"] if "event_id" in events.columns else list(ARRIVAL)
    w = Window.partitionBy("uns_path", "_b").orderBy(*total)
    prev = F.lag("arrived_at").over(w)
    df = (df.withColumn("_first", prev.isNull())
          .withColumn("_new", prev.isNull() | ((t - F.unix_micros(prev)) >= gap_us)))
    summary = df.groupBy("uns_path", "_b").agg(
        F.min("arrived_at").alias("_first_t"), F.max("arrived_at").alias("_last_t"),
        F.max(F.when(F.col("_new") & ~F.col("_first"), F.col("arrived_at"))).alias("_inner_start"))
    wb = Window.partitionBy("uns_path").orderBy("_b")
    prev_last = F.lag("_last_t").over(wb)
    summary = summary.withColumn(
        "_first_real", prev_last.isNull() | ((F.unix_micros("_first_t") - F.unix_micros(prev_last)) >= gap_us))
    open_start = F.coalesce(F.col("_inner_start"), F.when(F.col("_first_real"), F.col("_first_t")))
    summary = summary.withColumn(
        "_open", F.last(open_start, ignorenulls=True).over(wb.rowsBetween(Window.unboundedPreceding, 0)))
    summary = summary.select("uns_path", "_b", "_first_real", F.lag("_open").over(wb).alias("_carry"))
    df = df.join(summary, ["uns_path", "_b"])
    real = F.col("_new") & (~F.col("_first") | F.col("_first_real"))
    running = F.max(F.when(real, F.col("arrived_at"))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return (df.withColumn("first_seen", F.coalesce(running, F.col("_carry")))
            .drop("_b", "_first", "_new", "_first_real", "_carry"))


def debounce(deduped: DataFrame, gap: int = 180) -> DataFrame:
    """One row per burst: times, max version, last non-empty actor, sorted
    event ids and the last arrival's value per key."""
    b = with_bursts(deduped, gap)
    g = ["uns_path", "first_seen"]
    arrival = F.struct(*ARRIVAL)
    head = b.groupBy(*g).agg(
        F.max("arrived_at").alias("last_update"), F.max("version").alias("version"),
        F.max_by(F.when(F.col("actor") != "", F.col("actor")),
                 F.when(F.col("actor") != "", arrival)).alias("actor"),
        F.array_sort(F.collect_set("event_id")).alias("event_ids"))
    changes = _changes_of(_entries_by_key(b, g, list(ARRIVAL)), g)
    return head.join(changes, g, "left").withColumn(
        "changes", F.coalesce("changes", F.array().cast(J.ENTRIES_DDL))).select(
        "uns_path", "first_seen", "last_update", "version", "actor", "event_ids", "changes")


def iso_utc(ts: Column) -> Column:
    """ISO-8601 UTC text with 'Z'; six fraction digits only when non-zero.
    The text is UTC whatever the session's time zone."""
    frac = F.unix_micros(ts) % 1_000_000
    ts = F.to_utc_timestamp(ts, F.current_timezone())
    return F.when(frac == 0, F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")).otherwise(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"))


def build_diff_payloads(deduped: DataFrame, gap: int = 180) -> DataFrame:
    """One payload per burst: debounce timing with highest-version values."""
    b = with_bursts(deduped, gap)
    g = ["uns_path", "first_seen"]
    acc = accumulate(b, g)
    arrival = F.struct(*ARRIVAL)
    timing = b.groupBy(*g).agg(
        F.max("arrived_at").alias("last_update"),
        F.array_sort(F.collect_set("event_id")).alias("event_ids"),
        F.max_by("changed_at", arrival).alias("_last_changed_at"))
    out = timing.join(acc, g)
    span = (F.unix_micros("last_update") - F.unix_micros("first_seen")) / F.lit(1_000_000.0)
    return out.select(
        "uns_path", "first_seen", "last_update", "versions", "latest_version", "previous_version",
        "latest_actor", "event_ids", "changes", F.greatest(span, F.lit(0.0)).alias("span_seconds"),
        iso_utc(F.col("_last_changed_at")).alias("changed_at_text"), "actors", "timestamps")


def burst_profile(deduped: DataFrame, gap: int = 180) -> DataFrame:
    b = with_bursts(deduped, gap)
    per = b.groupBy("uns_path", "first_seen").agg(
        F.count("*").alias("n"), F.max("arrived_at").alias("last_update"))
    span = (F.unix_micros("last_update") - F.unix_micros("first_seen")) / F.lit(1_000_000.0)
    return per.groupBy("uns_path").agg(
        F.count("*").alias("bursts"), F.sum("n").alias("events"), F.max("n").alias("max_burst_events"),
        F.max(span).alias("max_span_seconds"))


def tag_collisions(events: DataFrame) -> DataFrame:
    """Tag ids reached from different trimmed paths.  Two partial
    aggregations (per path, then per tag id) instead of a window, so a hot
    tag never has to be sorted in one task."""
    t = events.select(py_strip(F.col("uns_path")).alias("path"), tag_id_struct(F.col("uns_path"))["tag_id"]
                      .alias("tag_id"), *ARRIVAL).filter(F.col("tag_id").isNotNull())
    per_path = t.groupBy("tag_id", "path").agg(F.count("*").alias("n"), F.min(F.struct(*ARRIVAL)).alias("first"))
    per_tag = per_path.groupBy("tag_id").agg(
        F.min_by(F.struct("path", "n"), F.col("first")).alias("owner"), F.sum("n").alias("total"))
    return per_tag.select("tag_id", F.col("owner.path").alias("first_path"),
                          (F.col("total") - F.col("owner.n")).alias("collisions")).filter(F.col("collisions") > 0)
