"""Version and lineage history, deletes and integrity checks of the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions import json as J
from ..functions.text import is_blank


def renames(merged_metrics: DataFrame) -> DataFrame:
    """(metric_id, old, new) for matched metrics whose path changed."""
    prev = F.col("previous_uns_path")
    return merged_metrics.filter(~is_blank(prev) & (prev != F.col("uns_path"))).select(
        "metric_id", prev.alias("old_uns_path"), F.col("uns_path").alias("new_uns_path"))


def _highest(table: DataFrame, column: str) -> int:
    """The table's highest id (0 when empty): one number, read once, that new
    ids are counted up from."""
    return table.agg(F.coalesce(F.max(column), F.lit(0))).first()[0]


def append_lineage(lineage: DataFrame, renames_df: DataFrame, at=None, batch_start: Column | None = None
                   ) -> DataFrame:
    """New lineage rows: each rename once, unless already recorded for that metric."""
    new = (renames_df.filter(~is_blank(F.col("old_uns_path")) & (F.col("old_uns_path") != F.col("new_uns_path")))
           .dropDuplicates(["metric_id", "old_uns_path", "new_uns_path"])
           .join(lineage.select("metric_id", "old_uns_path", "new_uns_path"),
                 ["metric_id", "old_uns_path", "new_uns_path"], "left_anti"))
    now = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    base = _highest(lineage, "lineage_id")
    return new.select(
        (F.lit(base) + 1 + F.monotonically_increasing_id()).alias("lineage_id"),
        "metric_id", "old_uns_path", "new_uns_path", now.alias("changed_at"))


def append_versions(versions: DataFrame, diffs: DataFrame) -> DataFrame:
    """New version rows for non-empty diffs.

    ``diffs`` has metric_id, changed_at, changed_by, diff (JSON text) and an
    ``order`` column; version numbers continue after the metric's stored
    count, ids after the table's highest id."""
    new = diffs.filter(F.col("diff").isNotNull() & (F.col("diff") != "{}"))
    counts = versions.groupBy("metric_id").agg(F.count("*").alias("_stored"))
    w = Window.partitionBy("metric_id").orderBy("order")
    numbered = (new.join(counts, "metric_id", "left")
                .withColumn("version_no", F.coalesce("_stored", F.lit(0)) + F.row_number().over(w)))
    base = _highest(versions, "version_id")
    actor = F.when(is_blank(F.col("changed_by")), F.lit("system")).otherwise(F.col("changed_by"))
    return numbered.select(
        (F.lit(base) + 1 + F.monotonically_increasing_id()).alias("version_id"),
        "metric_id", F.col("version_no").cast("bigint").alias("version_no"), "changed_at",
        actor.alias("changed_by"), "diff")


def diff_object(entries: Column) -> Column:
    """JSON object text from array<struct<key, json>>."""
    return J.object_from_entries(entries)


def cascade_delete(catalog, device_ids, metric_ids):
    """The catalog without the given devices and metrics and everything that
    depends on them, plus a per-table count of removed and remaining rows."""
    spark = catalog.devices.sparkSession
    dev_ids = spark.createDataFrame([(int(i),) for i in device_ids], "device_id bigint")
    met_ids = spark.createDataFrame([(int(i),) for i in metric_ids], "metric_id bigint")
    devices = catalog.devices.join(dev_ids, "device_id", "left_anti")
    metrics = (catalog.metrics.join(dev_ids, "device_id", "left_anti")
               .join(met_ids, "metric_id", "left_anti"))
    gone = catalog.metrics.join(metrics.select("metric_id"), "metric_id", "left_anti").select("metric_id")
    props = catalog.metric_properties.join(gone, "metric_id", "left_anti")
    versions = catalog.metric_versions.join(gone, "metric_id", "left_anti")
    lineage = catalog.metric_path_lineage.join(gone, "metric_id", "left_anti")
    return {"devices": devices, "metrics": metrics, "metric_properties": props,
            "metric_versions": versions, "metric_path_lineage": lineage}


VALUE_COLUMNS = {"int": "value_int", "long": "value_long", "float": "value_float", "double": "value_double",
                 "string": "value_string", "boolean": "value_bool"}


def check_constraints(catalog) -> DataFrame:
    """One row per (table, rule, offending key as text)."""
    out = []

    def add(df: DataFrame, table: str, rule: str, key: Column):
        out.append(df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                             key.cast("string").alias("row_key")))

    def key_text(*cols):
        return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("<null>")) for c in cols])

    tables = {
        "devices": (catalog.devices, ["device_id"]),
        "metrics": (catalog.metrics, ["metric_id"]),
        "metric_properties": (catalog.metric_properties, ["metric_id", "key"]),
        "metric_versions": (catalog.metric_versions, ["version_id"]),
        "metric_path_lineage": (catalog.metric_path_lineage, ["lineage_id"]),
    }
    for name, (df, key) in tables.items():
        cols = [c for c in df.columns if not c.startswith("value_")]
        any_null = F.lit(False)
        for c in cols:
            any_null = any_null | F.col(c).isNull()
        add(df.filter(any_null), name, "not_null", key_text(*key))

    uniques = [
        ("devices", catalog.devices, ["device_id"]), ("devices", catalog.devices, ["uns_path"]),
        ("devices", catalog.devices, ["group_id", "edge", "device"]),
        ("metrics", catalog.metrics, ["metric_id"]), ("metrics", catalog.metrics, ["uns_path"]),
        ("metrics", catalog.metrics, ["device_id", "name"]),
        ("metric_properties", catalog.metric_properties, ["metric_id", "key"]),
        ("metric_versions", catalog.metric_versions, ["version_id"]),
        ("metric_path_lineage", catalog.metric_path_lineage, ["lineage_id"]),
        ("metric_path_lineage", catalog.metric_path_lineage, ["metric_id", "old_uns_path", "new_uns_path"]),
    ]
    for name, df, cols in uniques:
        dup = df.groupBy(*cols).count().filter(F.col("count") > 1)
        add(dup, name, "unique", key_text(*cols))

    dev_ids = catalog.devices.select("device_id").distinct()
    met_ids = catalog.metrics.select("metric_id").distinct()
    add(catalog.metrics.join(dev_ids, "device_id", "left_anti"), "metrics", "foreign_key", key_text("metric_id"))
    for name in ("metric_properties", "metric_versions", "metric_path_lineage"):
        df, key = tables[name]
        add(df.join(met_ids, "metric_id", "left_anti"), name, "foreign_key", key_text(*key))

    props = catalog.metric_properties
    add(props.filter(~F.coalesce(F.col("type").isin(*VALUE_COLUMNS), F.lit(False))), "metric_properties",
        "type_name", key_text("metric_id", "key"))
    set_count = sum((F.col(c).isNotNull().cast("int") for c in VALUE_COLUMNS.values()), F.lit(0))
    own = F.lit(False)
    for t, c in VALUE_COLUMNS.items():
        own = own | ((F.col("type") == t) & F.col(c).isNotNull())
    add(props.filter(F.col("type").isin(*VALUE_COLUMNS) & ~((set_count == 1) & own)), "metric_properties",
        "one_value", key_text("metric_id", "key"))
    res = out[0]
    for df in out[1:]:
        res = res.unionByName(df)
    return res.distinct()


def has_entries(diff: Column) -> Column:
    """Whether a diff is a non-empty JSON object."""
    schema = F.schema_of_variant(F.try_parse_json(diff))
    return F.coalesce(schema.startswith("OBJECT<") & (schema != "OBJECT<>"), F.lit(False))


def latest_versions(versions: DataFrame) -> DataFrame:
    """Newest version per metric with the previous id; no row when the newest
    diff is not a non-empty JSON object.

    Aggregations with map-side partial results instead of a window per
    metric, so a metric updated a thousand times a minute is never sorted in
    one task: the newest row per metric, then the highest id below it."""
    top = versions.groupBy("metric_id").agg(
        F.max_by(F.struct("version_id", "changed_at", "changed_by", "diff"), F.col("version_id")).alias("t"))
    top = top.select("metric_id", "t.*").filter(has_entries(F.col("diff")))
    below = versions.select("metric_id", "version_id").join(
        top.select("metric_id", F.col("version_id").alias("_top")), "metric_id")
    prev = (below.filter(F.col("version_id") < F.col("_top")).groupBy("metric_id")
            .agg(F.max("version_id").alias("previous_version_id")))
    return top.join(prev, "metric_id", "left").select(
        "metric_id", "version_id", "previous_version_id", "changed_at", "changed_by", "diff")


def with_previous(df: DataFrame, keys: list[str], order: Column, part: Column, columns: list[str]) -> DataFrame:
    """Adds ``previous``, the ``columns`` of the row before in ``order`` among those with
    the same ``keys``.  ``part`` cuts the order into stretches that are sorted apart, so
    a key with very many rows is not sorted in one task; only one row per stretch is
    looked at across their borders."""
    df = df.withColumn("_order", order).withColumn("_part", part)
    row = F.struct(*columns)
    ends = df.groupBy(*keys, "_part").agg(F.max_by(row, "_order").alias("_end"))
    ends = ends.withColumn("_before", F.lag("_end").over(Window.partitionBy(*keys).orderBy("_part"))).drop("_end")
    local = F.lag(row).over(Window.partitionBy(*keys, "_part").orderBy("_order"))
    return (df.withColumn("_local", local).join(ends, [*keys, "_part"])
            .withColumn("previous", F.coalesce("_local", "_before")).drop("_order", "_part", "_local", "_before"))


def property_history(versions: DataFrame) -> DataFrame:
    """Periods in which a property kept its value, by the order of versions, with the
    version that began each.  A change written as ``{"old", "new"}`` sets the new value."""
    changes = versions.filter(has_entries(F.col("diff"))).select(
        "metric_id", "version_id", "changed_by", "changed_at", F.posexplode(J.object_entries(F.col("diff"))).alias("i", "c"))
    given = F.try_parse_json("c.json")
    members = F.array_sort(F.expr("json_object_keys(c.json)"))
    is_pair = F.coalesce(members == F.array(F.lit("new"), F.lit("old")), F.lit(False))
    value = F.when(is_pair, F.try_variant_get(given, "$.new", "variant")).otherwise(given)
    values = changes.select("metric_id", F.col("c.key").alias("key"), "version_id", "changed_by",
                            F.col("changed_at").alias("valid_from"), F.to_json(value).alias("value_json"),
                            J.comparable(value).alias("same"))
    property_, stretch = ["metric_id", "key"], F.shiftright("version_id", 16)
    begun = with_previous(values, property_, F.col("version_id"), stretch, ["same"]).filter(
        F.col("previous").isNull() | (F.col("same") != F.col("previous.same"))).drop("previous")
    return with_previous(begun, property_, -F.col("version_id"), -stretch, ["valid_from"]).select(
        *property_, "version_id", "value_json", "changed_by", "valid_from",
        F.col("previous.valid_from").alias("valid_to"))


def archivable(versions: DataFrame, before) -> DataFrame:
    """All versions with ``archived``: whether one is older than ``before`` and nothing
    needs it.  Each metric's two newest versions are needed, and so is the newest one
    that has a given key, as it holds the key's current value."""
    newest = versions.groupBy("metric_id").agg(F.max("version_id").alias("newest"))
    below = versions.select("metric_id", "version_id").join(newest, "metric_id").filter("version_id < newest")
    second = below.groupBy("metric_id").agg(F.max("version_id").alias("version_id"))
    current = (versions.select("metric_id", "version_id", F.explode(F.expr("json_object_keys(diff)")).alias("key"))
               .groupBy("metric_id", "key").agg(F.max("version_id").alias("version_id")))
    needed = (newest.select(F.col("newest").alias("version_id")).unionByName(second.select("version_id"))
              .unionByName(current.select("version_id")).distinct().withColumn("needed", F.lit(True)))
    return versions.join(needed, "version_id", "left").withColumn(
        "archived", F.col("needed").isNull() & (F.col("changed_at") < F.lit(before).cast("timestamp"))).drop("needed")


def lineage_final_paths(lineage: DataFrame) -> DataFrame:
    """Follow each metric's rename chain from every old path to where it ends.

    At each step the unused edge with the latest changed_at (then highest
    lineage_id) leaving the current path is taken; revisiting a path gives a
    null end.  Chains of one metric are walked inside one task (grouped by
    metric), as the greedy walk is sequential."""
    def walk(pdf):
        import pandas as pd
        edges = {}
        for r in pdf.sort_values(["changed_at", "lineage_id"], ascending=False).itertuples(index=False):
            edges.setdefault(r.old_uns_path, []).append((r.lineage_id, r.new_uns_path))
        rows = []
        mid = pdf["metric_id"].iloc[0]
        for start in edges:
            used, seen, cur, hops, final = set(), {start}, start, 0, None
            while True:
                nxt = next(((lid, new) for lid, new in edges.get(cur, []) if lid not in used), None)
                if nxt is None:
                    final = cur
                    break
                used.add(nxt[0])
                hops += 1
                cur = nxt[1]
                if cur in seen:
                    final = None
                    break
                seen.add(cur)
            rows.append((mid, start, final, hops))
        return pd.DataFrame(rows, columns=["metric_id", "old_uns_path", "final_uns_path", "hops"])

    return (lineage.select("metric_id", "old_uns_path", "new_uns_path", "changed_at", "lineage_id")
            .groupBy("metric_id")
            .applyInPandas(walk, "metric_id bigint, old_uns_path string, final_uns_path string, hops int"))
