"""Reports over the catalog and the pipeline stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def catalog_counts(catalog) -> DataFrame:
    parts = [catalog.devices.agg(F.count("*").alias("rows")).select(F.lit("devices").alias("entity"), "rows"),
             catalog.metrics.agg(F.count("*").alias("rows")).select(F.lit("metrics").alias("entity"), "rows"),
             catalog.metric_properties.agg(F.count("*").alias("rows")).select(F.lit("properties").alias("entity"),
                                                                               "rows")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def lookup_properties(props: DataFrame, metrics: DataFrame, key: str | None = None,
                      metric_ids=None) -> DataFrame:
    """Stored properties by key and/or metric with the typed value as text."""
    p = props.dropDuplicates(["metric_id", "key"])
    if key is not None:
        p = p.filter(F.col("key") == key)
    if metric_ids is not None:
        p = p.filter(F.col("metric_id").isin([int(i) for i in metric_ids]))
    text = F.coalesce(F.col("value_string"), F.col("value_int").cast("string"), F.col("value_long").cast("string"),
                      F.when(F.col("value_bool"), "true").when(~F.col("value_bool"), "false"),
                      F.col("value_float").cast("string"), F.col("value_double").cast("string"))
    return (p.join(metrics.select("metric_id", "uns_path"), "metric_id")
            .select("metric_id", "uns_path", "key", "type", text.alias("value_text"))
            .orderBy("uns_path", "key"))


def list_catalog(devices: DataFrame, metrics: DataFrame) -> DataFrame:
    d = devices.select("device_id", F.col("uns_path").alias("device_path"), "group_id", "edge", "device")
    return (metrics.join(d, "device_id")
            .select("device_path", "group_id", "edge", "device", "name", "uns_path", "tag_id", "datatype")
            .orderBy("device_path", "uns_path"))


def metric_history(versions: DataFrame, lineage: DataFrame, metric_ids=None) -> DataFrame:
    v = versions.select("metric_id", F.lit("version").alias("kind"), F.col("version_id").alias("entry_id"),
                        "changed_at", F.col("changed_by").alias("actor"), F.col("diff").alias("detail"))
    l_ = lineage.select("metric_id", F.lit("rename").alias("kind"), F.col("lineage_id").alias("entry_id"),
                        "changed_at", F.lit(None).cast("string").alias("actor"),
                        F.concat_ws(" -> ", "old_uns_path", "new_uns_path").alias("detail"))
    both = v.unionByName(l_)
    if metric_ids is not None:
        ids = both.sparkSession.createDataFrame([(int(i),) for i in metric_ids], "metric_id bigint")
        both = both.join(ids, "metric_id", "left_semi")
    return both.orderBy(F.col("changed_at").desc(), F.col("entry_id").desc())


def property_type_profile(props: DataFrame) -> DataFrame:
    from pyspark.sql import Window
    p = props.dropDuplicates(["metric_id", "key"])
    per = p.groupBy("key", "type").agg(F.count("*").alias("properties"),
                                        F.countDistinct("metric_id").alias("metrics"))
    return per.withColumn("key_types", F.count("*").over(Window.partitionBy("key")).cast("int"))


def reject_summary(parsed: DataFrame, headers: DataFrame, gated: DataFrame) -> DataFrame:
    """Messages per (stage, reason), each counted at its first rejecting stage.

    ``parsed`` is parse_topics output, ``headers`` decode_payloads output and
    ``gated`` gate_frames output (all keyed by msg_id)."""
    j = (parsed.select("msg_id", F.col("reject_reason").alias("topic_reason"))
         .join(headers.select("msg_id", "ok"), "msg_id", "left")
         .join(gated.select("msg_id", F.col("reject_reason").alias("frame_reason")), "msg_id", "left"))
    stage = (F.when(F.col("topic_reason").isNotNull(), "topic")
             .when(~F.coalesce(F.col("ok"), F.lit(False)), "decode")
             .when(F.col("frame_reason").isNotNull(), "frame").otherwise("accepted"))
    reason = (F.when(F.col("topic_reason").isNotNull(), F.col("topic_reason"))
              .when(~F.coalesce(F.col("ok"), F.lit(False)), "undecodable")
              .when(F.col("frame_reason").isNotNull(), F.col("frame_reason")).otherwise("ok"))
    return j.groupBy(stage.alias("stage"), reason.alias("reason")).agg(F.count("*").alias("messages"))


def arrival_lag_percentiles(parsed: DataFrame, headers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per edge node: message count and approximate p50/p95/p99 of the delay
    between the payload timestamp and landing, in milliseconds."""
    ok = parsed.filter(F.col("reject_reason").isNull()).select("msg_id", "group_id", "edge", "received_at")
    h = headers.filter(F.col("ok") & F.col("payload_ts").isNotNull()).select("msg_id", "payload_ts")
    lag = (F.floor(F.unix_micros("received_at") / 1000) - F.col("payload_ts")).cast("double")
    j = ok.join(h, "msg_id").withColumn("lag_ms", lag)
    return j.groupBy("group_id", "edge").agg(
        F.count("*").alias("n"),
        F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy).alias("_p")).select(
        "group_id", "edge", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"),
        F.col("_p")[2].alias("p99"))


def dimension_drift(gated: DataFrame, devices: DataFrame) -> DataFrame:
    """Stored devices whose latest accepted device birth reports other dimensions."""
    births = gated.filter((F.col("msg_type") == "DBIRTH") & F.col("device").isNotNull() & F.col("accepted"))
    last = births.groupBy("device_path").agg(
        F.max_by(F.struct("country", "business_unit", "plant"), F.col("msg_id")).alias("b"))
    j = last.join(devices.select(F.col("uns_path").alias("device_path"), "country", "business_unit", "plant"),
                  "device_path")
    fields = ["country", "business_unit", "plant"]
    stacked = j.select("device_path", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("stored_value"), F.col("b." + f).alias("birth_value"))
        for f in fields])).alias("x")).select("device_path", "x.*")
    return stacked.filter(~F.col("stored_value").eqNullSafe(F.col("birth_value")))


def version_rate_profile(versions: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per metric: versions, the most versions in any one minute, distinct
    top-level keys changed, and the first and last change.

    Finds metrics that change fast enough to keep a debounce window open or
    to flood the historian.  Every step is a partial aggregation, so a metric
    that changes a thousand times a minute is combined map-side."""
    v = versions.select("metric_id", "changed_at", "diff")
    per_minute = v.groupBy("metric_id", F.date_trunc("minute", "changed_at").alias("_m")).agg(
        F.count("*").alias("_n"))
    peak = per_minute.groupBy("metric_id").agg(F.max("_n").alias("peak_per_minute"))
    keys = (v.select("metric_id", F.explode(F.expr("json_object_keys(diff)")).alias("key"))
            .dropDuplicates(["metric_id", "key"]).groupBy("metric_id").agg(F.count("*").alias("changed_keys")))
    totals = v.groupBy("metric_id").agg(F.count("*").alias("versions"), F.min("changed_at").alias("first_change"),
                                        F.max("changed_at").alias("last_change"))
    paths = metrics.select("metric_id", "uns_path").dropDuplicates(["metric_id"])
    return (totals.join(peak, "metric_id").join(keys, "metric_id", "left").join(paths, "metric_id", "left")
            .select("metric_id", "uns_path", "versions", "peak_per_minute",
                    F.coalesce("changed_keys", F.lit(0)).cast("bigint").alias("changed_keys"),
                    "first_change", "last_change"))
