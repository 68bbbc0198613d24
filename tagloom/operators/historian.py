"""What the historian holds after all deliveries, and what it still lacks:
comparison with the catalog, backfills, dead letters and delivery times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions import json as J
from ..functions.tagid import tag_id_struct
from ..functions.text import is_blank, py_strip
from ..sources.store import write_once
from . import changes as CH, publish as P

BODY_DDL = "struct<properties: map<string, array<array<variant>>>>"
WEEK = 604_800


def sent_value(json: Column) -> Column:
    """A JSON literal as the historian takes it: no null, true or false."""
    return (F.when(json == "null", '""').when(json.isin("true", "false"), F.concat(F.lit('"'), json, F.lit('"')))
            .otherwise(json))


def by_key(df: DataFrame) -> DataFrame:
    """``df`` to be joined by sorting both sides.  Spark judges exploded or well
    compressed rows by the size of their files and would collect them on the driver."""
    return df.hint("merge")


# ------------------------------------------------------------------ deliveries
def body_entries(bodies: DataFrame) -> DataFrame:
    """One row per entry of every request body, in order; a tag without entries
    has one row with null ``key``."""
    tags = bodies.select("request_id", F.explode(F.from_json("body", BODY_DDL)["properties"]).alias("tag_id", "entries"))
    entries = tags.select("request_id", "tag_id", F.posexplode_outer("entries").alias("idx", "entry"))
    return entries.select("request_id", "tag_id", "idx", F.try_variant_get(F.get("entry", 0), "$", "string").alias("key"),
                          F.to_json(F.get("entry", 2)).alias("json"), J.comparable(F.get("entry", 2)).alias("same"))


def is_success() -> Column:
    return F.coalesce(F.col("http_status").between(200, 299), F.lit(False))


def held_entries(bodies: DataFrame, attempts: DataFrame) -> DataFrame:
    """What delivered requests left on the historian: per tag and key the value
    delivered last, and one row with null ``key`` per tag."""
    delivered = attempts.filter(is_success()).groupBy("request_id").agg(F.min("finished_at").alias("at"))
    entries = body_entries(bodies).join(by_key(delivered), "request_id")
    last = entries.filter(F.col("key").isNotNull()).groupBy("tag_id", "key").agg(
        F.max_by(F.struct("json", "same"), F.struct("at", "request_id", "idx")).alias("value"))
    tags = entries.select("tag_id").distinct()
    return last.select("tag_id", "key", "value.*").unionByName(tags, allowMissingColumns=True)


def catalog_entries(metrics: DataFrame, properties: DataFrame) -> DataFrame:
    """Every stored property of a metric with a tag id, with its value as it is sent."""
    kind = F.col("type")
    value = (F.when(kind.isin("int", "long"), F.coalesce(F.col("value_int").cast("bigint"), F.col("value_long"))
                    .cast("string"))
             .when(kind == "float", J.number(F.col("value_float"))).when(kind == "double", J.number(F.col("value_double")))
             .when(kind == "boolean", F.col("value_bool").cast("string"))
             .when(kind == "string", J.quote(F.col("value_string"))))
    return (properties.dropDuplicates(["metric_id", "key"]).join(by_key(tagged(metrics)), "metric_id")
            .select("metric_id", "tag_id", "key", "type", "value_float",
                    sent_value(F.coalesce(value, F.lit("null"))).alias("value_json")))


def tagged(metrics: DataFrame) -> DataFrame:
    """Metric ids with the tag ids of their paths, where there is one."""
    return metrics.select("metric_id", tag_id_struct(F.col("uns_path"))["tag_id"].alias("tag_id")).filter(
        F.col("tag_id").isNotNull())


def catalog_parity(metrics: DataFrame, properties: DataFrame, held: DataFrame) -> DataFrame:
    """Tags that the historian lacks (missing), holds otherwise than the catalog
    (stale) or holds without a metric (extra), with the keys that differ."""
    metrics, stored = by_key(tagged(metrics)), by_key(catalog_entries(metrics, properties))
    tags, values = by_key(held.filter("key IS NULL").select("tag_id")), by_key(held.filter("key IS NOT NULL"))
    keys = F.array_sort(F.collect_set("key")).alias("keys")
    none = F.array().cast("array<string>")

    there = metrics.join(tags, "tag_id").join(values, "tag_id").select("metric_id", "key", "same")
    own = stored.join(tags, "tag_id", "left_semi").select(
        "metric_id", "key", "value_float", J.comparable(F.parse_json("value_json")).alias("own"))
    is_number = ~F.col("same").rlike(r'^["\[{ntf]')
    equal = (F.col("own") == F.col("same")) | (is_number & (F.col("same").try_cast("float") == F.col("value_float")))
    stale = (own.join(there, ["metric_id", "key"], "full_outer").filter(~F.coalesce(equal, F.lit(False)))
             .groupBy("metric_id").agg(keys).join(metrics, "metric_id").withColumn("status", F.lit("stale")))
    missing = (metrics.join(tags, "tag_id", "left_anti").join(stored.groupBy("metric_id").agg(keys), "metric_id", "left")
               .withColumn("status", F.lit("missing")))
    extra = (tags.join(metrics, "tag_id", "left_anti").join(values.groupBy("tag_id").agg(keys), "tag_id", "left")
             .withColumn("status", F.lit("extra")).withColumn("metric_id", F.lit(None).cast("bigint")))
    columns = ["tag_id", "metric_id", "status", F.coalesce("keys", none).alias("keys")]
    return stale.select(columns).unionByName(missing.select(columns)).unionByName(extra.select(columns))


def preview_sync(keyed: DataFrame, metrics: DataFrame, versions: DataFrame, held: DataFrame) -> DataFrame:
    """Values that a sync of the changed metrics would add or change on the historian."""
    events = CH.version_events(keyed, metrics, versions).select(
        "metric_id", "version", "actor", F.posexplode("changes").alias("idx", "change")).join(tagged(metrics), "metric_id")
    due = (events.withColumn("key", py_strip(F.col("change.key")))
           .filter(F.col("key") != "").groupBy("metric_id", "tag_id", "key")
           .agg(F.max_by(F.struct(F.col("change.json").alias("json"), "version", "actor"), F.struct("version", "idx"))
                .alias("new")))
    new = sent_value(F.col("new.json"))
    old = held.filter("key IS NOT NULL").withColumnRenamed("json", "old_json")
    return due.join(old, ["tag_id", "key"], "left").filter(
        ~F.col("same").eqNullSafe(J.comparable(F.parse_json(new)))).select(
        "metric_id", "key", "tag_id", F.when(F.col("same").isNull(), "added").otherwise("changed").alias("status"),
        "old_json", new.alias("new_json"), F.col("new.version").alias("version_id"), F.col("new.actor").alias("changed_by"))


# ------------------------------------------------------------------- backfills
def pack_tags(entries: DataFrame, out: str, at=None, max_tags: int = 100, max_bytes: int = 1_000_000) -> DataFrame:
    """Write request bodies for ``entries`` (tag_id, key, value_json) below ``out`` and
    return the ``request_no`` of every tag.  All entries of a tag share a body.  A tag
    whose body is too large alone has no number and is written to the dead letters."""
    entries = write_once(entries.select("tag_id", "key", "value_json"), f"{out}/entries")
    places = P.ordinal_within(entries.select("tag_id", F.lit(0).alias("lane")).distinct(), "lane", "tag_id")
    batches = write_once(places.select(
        "tag_id", F.col("ordinal").alias("payload_id"), "lane",
        F.floor(F.col("ordinal") / max_tags).cast("bigint").alias("batch_no"), F.col("ordinal").alias("place")),
        f"{out}/batches")
    rows = entries.join(batches.select("tag_id", "payload_id"), "tag_id").withColumn("idx", F.hash("key")).withColumn(
        "time", P.send_time(at))
    batches_only = batches.drop("tag_id")
    parts = write_once(P.split_requests(rows, batches_only, max_bytes=max_bytes), f"{out}/parts")
    # A batch has at most max_tags parts.
    number = F.when(F.col("status") == "sent", F.col("batch_no") * max_tags + F.col("part_no"))
    numbered = batches.select("tag_id", "payload_id").join(
        parts.select("payload_id", "lane", "place", number.alias("request_no")), "payload_id")
    sent = numbered.filter(F.col("request_no").isNotNull()).withColumnRenamed("request_no", "batch_no").drop("tag_id")
    write_once(P.build_requests(rows, sent, max_bytes=max_bytes), f"{out}/requests")
    write_once(numbered.filter(F.col("request_no").isNull()).select("tag_id"), f"{out}/dead_letters")
    return numbered.select("tag_id", "request_no")


def backfill_catalog(metrics: DataFrame, properties: DataFrame, out: str, at=None, max_tags: int = 100,
                     max_bytes: int = 1_000_000) -> DataFrame:
    """Write the requests that send the whole catalog, and show which one carries each property."""
    entries = catalog_entries(metrics, properties).filter(~is_blank(F.col("key")))
    numbers = pack_tags(entries, out, at, max_tags, max_bytes)
    return entries.join(numbers, "tag_id").select("metric_id", "key", "tag_id", "value_json", "request_no")


def replay_window(metrics: DataFrame, versions: DataFrame, start=None, end=None, gap: int = 180) -> DataFrame:
    """Diff payloads of the versions from ``start`` until before ``end``, as if each had just arrived."""
    if start is not None:
        versions = versions.filter(F.col("changed_at") >= F.lit(start).cast("timestamp"))
    if end is not None:
        versions = versions.filter(F.col("changed_at") < F.lit(end).cast("timestamp"))
    every = metrics.select("metric_id", F.lit(0).cast("timestamp").alias("commit_ts"), F.lit(0).alias("lsn"),
                           F.lit(0).alias("pos"))
    events = CH.version_events(every, metrics, versions).withColumn("arrived_at", F.col("changed_at")).withColumn(
        "lsn", F.col("version"))
    return CH.build_diff_payloads(events, gap).drop("actors", "timestamps")


# ---------------------------------------------------------------- dead letters
def latest_finish(attempts: DataFrame, now=None):
    """``now`` if given, else the time at which the last attempt finished."""
    return now if now is not None else attempts.agg(F.max("finished_at")).first()[0]


def dead_requests(attempts: DataFrame, retries: int = 6) -> DataFrame:
    """Requests that are given up: ``dead_at`` and the outcome of the last attempt."""
    return P.request_status(attempts, ["request_id"], retries).filter("status = 'dead'").select(
        "request_id", F.col("last.finished_at").alias("dead_at"), "last.http_status", "last.error_kind")


def dead_letter_backlog(bodies: DataFrame, diffs: DataFrame, attempts: DataFrame, now=None, ttl: int = WEEK) -> DataFrame:
    """Diffs of dead requests that no later attempt has delivered, with their age."""
    now = latest_finish(attempts, now)
    diffs = diffs.dropDuplicates(["request_id", "diff_id"])
    success = attempts.filter(is_success()).groupBy("request_id").agg(F.max("finished_at").alias("delivered_at"))
    delivered = diffs.join(success, "request_id").groupBy("diff_id").agg(F.max("delivered_at").alias("delivered_at"))
    letters = (diffs.join(dead_requests(attempts), "request_id").join(delivered, "diff_id", "left")
               .filter(F.col("delivered_at").isNull() | (F.col("delivered_at") <= F.col("dead_at"))))
    first = F.struct("dead_at", "request_id", "tag_id", "http_status", "error_kind")
    rows = letters.groupBy("diff_id").agg(F.min_by(first, F.struct("dead_at", "request_id")).alias("first"),
                                          F.count("*").alias("deaths")).select("diff_id", "deaths", "first.*")
    age = (F.unix_micros(F.lit(now).cast("timestamp")) - F.unix_micros("dead_at")) / F.lit(1e6)
    rows = rows.join(bodies.select("request_id", "lane"), "request_id", "left").withColumn("age_seconds", age).withColumn(
        "expired", F.col("age_seconds") >= ttl)
    lanes = rows.groupBy("lane").agg(F.count_if(~F.col("expired")).alias("lane_pending")).withColumnRenamed("lane", "_lane")
    return rows.join(lanes, F.col("lane").eqNullSafe(F.col("_lane"))).select(
        "diff_id", "lane", "request_id", "tag_id", "dead_at", "http_status", "error_kind", "deaths", "age_seconds",
        "expired", "lane_pending")


def undelivered_values(bodies: DataFrame, diffs: DataFrame, attempts: DataFrame, now=None, ttl: int = WEEK) -> DataFrame:
    """Per tag and key the value of the newest entry, where that is in a dead request
    younger than ``ttl``.  A value that a newer one has replaced is not among them,
    whether that was delivered, is being retried or waits for its first attempt."""
    now = latest_finish(attempts, now)
    queued = diffs.groupBy("request_id", "tag_id").agg(F.max("queued_at").alias("queued_at"))
    entries = (body_entries(bodies).filter(F.col("key").isNotNull())
               .join(bodies.select("request_id", "created_at"), "request_id")
               .join(queued, ["request_id", "tag_id"], "left").join(dead_requests(attempts), "request_id", "left"))
    order = F.struct(F.coalesce("queued_at", "created_at"), F.col("dead_at").isNull(), "request_id", "idx")
    newest = entries.groupBy("tag_id", "key").agg(
        F.max_by(F.struct(F.col("json").alias("value_json"), "request_id", "dead_at"), order).alias("e"))
    age = F.unix_micros(F.lit(now).cast("timestamp")) - F.unix_micros("dead_at")
    return newest.select("tag_id", "key", "e.*").filter(age < ttl * 1_000_000).drop("dead_at")


def delivery_latency(diffs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per UTC day of queueing: diffs queued and delivered, and percentiles of the seconds in between."""
    success = attempts.filter(is_success()).groupBy("request_id").agg(F.min("finished_at").alias("delivered_at"))
    per_diff = diffs.join(success, "request_id", "left").groupBy("diff_id").agg(
        F.min("queued_at").alias("queued_at"), F.min("delivered_at").alias("delivered_at"))
    seconds = (F.unix_micros("delivered_at") - F.unix_micros("queued_at")) / F.lit(1e6)
    day = F.to_date(F.to_utc_timestamp("queued_at", F.current_timezone()))
    return per_diff.groupBy(day.alias("day")).agg(
        F.count("*").alias("queued"), F.count("delivered_at").alias("delivered"),
        F.percentile_approx(seconds, 0.5, 10_000).alias("p50"), F.percentile_approx(seconds, 0.95, 10_000).alias("p95"))
