"""JSON helpers: literals from typed columns, and a small per-row codec for
foreign JSON objects whose key order and literal spelling must survive."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, functions as F, types as T

ENTRIES_DDL = "array<struct<key:string,json:string>>"
ENTRIES_TYPE = T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("json", T.StringType())]))


def quote(text: Column) -> Column:
    """A JSON string literal for ``text``."""
    return F.regexp_replace(F.regexp_replace(F.to_json(F.array(text)), r"^\[", ""), r"\]$", "")


def literal(kind: Column, long_v: Column, double_v: Column, bool_v: Column, string_v: Column,
            json_v: Column) -> Column:
    """JSON text of a typed value; ``null`` when there is none."""
    return (F.when(kind.isin("int", "long"), long_v.cast("string"))
            .when(kind.isin("float", "double"),
                  F.when(F.isnan(double_v) | (F.abs(double_v) == float("inf")), F.lit("null"))
                  .otherwise(double_v.cast("string")))
            .when(kind == "boolean", F.when(bool_v, "true").when(~bool_v, "false").otherwise("null"))
            .when(kind == "string", quote(string_v))
            .when(kind.isin("set", "sets"), json_v)
            .otherwise(F.lit("null")))


def number(value: Column) -> Column:
    """A JSON number; NaN and infinities, which JSON lacks, as strings."""
    text = value.cast("string")
    return F.when(F.isnan(value) | (F.abs(value) == float("inf")), quote(text)).otherwise(text)


def comparable(value: Column) -> Column:
    """Text that is equal for equal JSON values: 1 equals 1.0 but not "1", and the
    order of an object's members does not matter."""
    kind = F.schema_of_variant(value)
    number = F.try_variant_get(value, "$", "double")
    whole = F.when(number == F.floor(number), number.try_cast("decimal(38,0)").cast("string"))
    fractional = (kind == "DOUBLE") | (kind.startswith("DECIMAL") & ~kind.endswith(",0)"))
    return F.when(fractional, F.coalesce(whole, number.cast("string"))).otherwise(F.to_json(value))


def object_from_entries(entries: Column) -> Column:
    """``{"k": v, ...}`` from array<struct<key, json>> in array order."""
    return F.concat(F.lit("{"), F.array_join(
        F.transform(entries, lambda e: F.concat(quote(e["key"]), F.lit(":"), e["json"])), ","), F.lit("}"))


def dumps(value) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def _object_entries(text):
    if text is None:
        return None
    try:
        value = json.loads(text)
    except (ValueError, TypeError):
        return None
    if not isinstance(value, dict):
        return None
    return [{"key": k, "json": dumps(v)} for k, v in value.items()]


@F.pandas_udf(ENTRIES_TYPE)
def object_entries(texts: pd.Series) -> pd.Series:
    """Top-level entries of a JSON object in document order, values as compact
    JSON literals; null when the text is not a JSON object."""
    return texts.map(_object_entries)
