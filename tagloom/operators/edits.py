"""Text edits of properties: ``key=value`` parsing with typed values, metric
path splitting into hierarchy fields, and the versions the edits create."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions import json as J
from ..functions.text import py_strip
from .history import append_versions

INT_RE = r"^[\p{IsWhite_Space}\x1C-\x1F]*[+-]?\d+[\p{IsWhite_Space}\x1C-\x1F]*$"
FLOAT_RE = (r"(?i)^[\p{IsWhite_Space}\x1C-\x1F]*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?|nan)"
            r"[\p{IsWhite_Space}\x1C-\x1F]*$")


def text_value_type(value: Column) -> Column:
    """int / long (64-bit, else reject) / double / boolean / string."""
    digits = py_strip(value)
    as_long = digits.try_cast("bigint")
    is_int = value.rlike(INT_RE)
    return (F.when(is_int, F.when(as_long.isNull(), F.lit("reject"))
                   .when(as_long.between(-2147483648, 2147483647), "int").otherwise("long"))
            .when(value.rlike(FLOAT_RE), "double")
            .when(F.lower(value).isin("true", "false"), "boolean")
            .otherwise("string"))


def type_text_properties(edits: DataFrame) -> DataFrame:
    """One typed row per edit; no ``=`` or a blank key rejects the edit."""
    pair = F.col("pair")
    at = F.instr(pair, "=")
    key = py_strip(F.substring_index(pair, "=", 1))
    stamp = F.date_format(F.col("requested_at"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    value = F.replace(F.expr("substring(pair, instr(pair, '=') + 1)"), F.lit("{timestamp}"), stamp)
    df = edits.withColumn("_v", value).withColumn("_t", text_value_type(F.col("_v")))
    bad = (at == 0) | (key == "") | (F.col("_t") == "reject")
    t = F.col("_t")
    v = F.col("_v")
    return df.select(
        "*", bad.alias("reject"),
        F.when(~bad, key).alias("key"), F.when(~bad, t).alias("type"),
        F.when(~bad & t.isin("int", "long"), py_strip(v).try_cast("bigint")).alias("value_long"),
        F.when(~bad & (t == "double"), py_strip(v).try_cast("double")).alias("value_double"),
        F.when(~bad & (t == "boolean"), F.lower(v) == "true").alias("value_bool"),
        F.when(~bad & (t == "string"), v).alias("value_string"),
    ).drop("_v", "_t")


DEFAULTS = {"country": "TestCountry", "business_unit": "TestBU", "plant": "TestPlant"}


def split_hierarchy(edits: DataFrame, country: str = "TestCountry", business_unit: str = "TestBU",
                    plant: str = "TestPlant") -> DataFrame:
    """Hierarchy fields from a metric path: last segment is the metric name,
    the rest group / country / unit / plant ... edge / device."""
    segs = F.filter(F.split(F.col("metric_path"), "/"), lambda s: s != "")
    n = F.size(segs)
    d = F.slice(segs, 1, n - 1)
    dn = n - 1
    ok = n >= 2
    group = F.get(d, 0)
    return edits.select(
        "edit_id", (~ok).alias("reject"),
        F.when(ok, group).alias("group_id"),
        F.when(ok, F.coalesce(F.get(d, 1), F.lit(country))).alias("country"),
        F.when(ok, F.coalesce(F.get(d, 2), F.lit(business_unit))).alias("business_unit"),
        F.when(ok, F.coalesce(F.get(d, 3), F.lit(plant))).alias("plant"),
        F.when(ok, F.when(dn >= 2, F.get(d, dn - 2)).otherwise(F.concat(group, F.lit("-edge")))).alias("edge"),
        F.when(ok, F.get(d, dn - 1)).alias("device"),
        F.when(ok, F.array_join(d, "/")).alias("device_path"),
        F.when(ok, F.element_at(segs, -1)).alias("metric_name"),
    )


def typed_json(t: Column, lng: Column, dbl: Column, b: Column, s: Column) -> Column:
    return (F.when(t.isin("int", "long"), lng.cast("string"))
            .when(t == "double", J.number(dbl))
            .when(t == "boolean", F.when(b, "true").when(~b, "false").otherwise("null"))
            .otherwise(J.quote(s)))


def edit_versions(typed_edits: DataFrame, metrics: DataFrame, versions: DataFrame) -> DataFrame:
    """One new version per (metric, requested_at, requested_by) request whose
    diff (key -> typed value, highest edit_id per key) is non-empty."""
    ok = typed_edits.filter(~F.col("reject")).join(
        metrics.select("metric_id", F.col("uns_path").alias("metric_path")), "metric_path")
    req = ["metric_id", "requested_at", "requested_by"]
    per_key = ok.groupBy(*req, "key").agg(
        F.max_by(typed_json(F.col("type"), F.col("value_long"), F.col("value_double"), F.col("value_bool"),
                            F.col("value_string")), F.col("edit_id")).alias("json"),
        F.min("edit_id").alias("first_edit"))
    per_req = per_key.groupBy(*req).agg(
        F.array_sort(F.collect_list(F.struct("first_edit", "key", "json"))).alias("es"),
        F.min("first_edit").alias("first_edit"))
    diffs = per_req.select(
        "metric_id", F.col("requested_at").alias("changed_at"), F.col("requested_by").alias("changed_by"),
        J.object_from_entries(F.transform("es", lambda e: F.struct(e["key"].alias("key"), e["json"].alias("json"))))
        .alias("diff"), F.struct("requested_at", "first_edit").alias("order"))
    return append_versions(versions, diffs)
