"""Broker messages: topic filtering and parsing, payload decoding and the
per-metric, per-cell and per-property projections of decoded payloads."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ..functions import paths, sparkplug
from ..functions.text import py_strip
from ..session import spread

BIRTH_PATTERNS = ("spBv1.0/+/NBIRTH/#", "spBv1.0/+/DBIRTH/#")


def _pattern_regex(pattern: str) -> str:
    levels = pattern.split("/")
    out = []
    for i, level in enumerate(levels):
        if level == "#" and i == len(levels) - 1:
            return "^" + "/".join(out) + ("(/.*)?$" if out else ".*$")
        out.append("[^/]*" if level == "+" else re.escape(level))
    return "^" + "/".join(out) + "$"


def filter_topics(messages: DataFrame, patterns=BIRTH_PATTERNS) -> DataFrame:
    """Messages whose topic matches a subscription pattern (``+`` one level,
    a final ``#`` any remaining levels, zero or more)."""
    cond = F.lit(False)
    for p in patterns:
        cond = cond | F.col("topic").rlike(_pattern_regex(p))
    return messages.filter(cond)


def parse_topics(messages: DataFrame) -> DataFrame:
    """Adds group_id, msg_type (upper case), edge, device and reject_reason.

    Fewer than four parts is ``too_few_parts``; a first part other than
    ``spBv1.0`` (any case) is ``bad_prefix``.  Parts after the fifth are ignored.
    """
    parts = F.split(F.col("topic"), "/")
    reason = (F.when(F.size(parts) < 4, "too_few_parts")
              .when(F.lower(F.get(parts, 0)) != "spbv1.0", "bad_prefix"))
    ok = reason.isNull()
    return messages.select(
        "*",
        F.when(ok, F.get(parts, 1)).alias("group_id"),
        F.when(ok, F.upper(F.get(parts, 2))).alias("msg_type"),
        F.when(ok, F.get(parts, 3)).alias("edge"),
        F.when(ok, F.get(parts, 4)).alias("device"),
        reason.alias("reject_reason"),
    )


def decode_chunks(messages: DataFrame, chunk_size: int = 10000, keep: tuple = ()) -> DataFrame:
    """Decoded payloads, one row per message and chunk of at most ``chunk_size``
    metrics (a birth may declare a million metrics).  Every chunk row repeats the
    message header and the ``keep`` columns; rejects have one row with ``ok`` false.

    Carrying ``keep`` through the decoder (instead of joining back on msg_id)
    keeps the plan a single narrow stage, which streaming queries need."""
    keep = tuple(keep)
    cols = spread(messages.select("msg_id", "payload", *keep))
    ddl = sparkplug.DECODED_DDL
    schema = sparkplug.DECODED_T
    if keep:
        extra = StructType([cols.schema[k] for k in keep])
        ddl = ddl + ", " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in extra.fields)
        schema = pa.schema(list(sparkplug.DECODED_T) + list(to_arrow_schema(extra)))

    def run(batches):
        return sparkplug.decode_batches(batches, chunk_size, keep, schema)

    return cols.mapInArrow(run, ddl)


def decode_payloads(messages: DataFrame) -> DataFrame:
    """One header row per message: ok, compressed, payload_ts, seq, uuid, metric_count, reject_reason."""
    return (decode_chunks(messages).filter(F.col("chunk") == 0)
            .select("msg_id", "ok", "compressed", "payload_ts", "seq", "uuid", "metric_count", "reject_reason"))


def metric_rows(decoded: DataFrame, *keep: str) -> DataFrame:
    """Explode decoded chunks into one row per metric (columns of METRIC plus msg_id and ``keep``)."""
    return (decoded.filter(F.col("ok"))
            .select("msg_id", *keep, F.explode("metrics").alias("m"))
            .select("msg_id", *keep, "m.*"))


METRIC_COLUMNS = ("msg_id", "pos", "name", "alias", "datatype", "ts_ms", "value_kind", "value_long",
                  "value_double", "value_bool", "value_string", "value_bytes")


def project_metrics(messages: DataFrame) -> DataFrame:
    """One row per metric of every decodable payload."""
    return metric_rows(decode_chunks(messages)).select(*METRIC_COLUMNS)


def explode_datasets(metrics: DataFrame) -> DataFrame:
    """Table-valued metrics as one row per (row_idx, col_idx) cell."""
    rows = (metrics.filter(F.col("dataset").isNotNull())
            .select("msg_id", "pos", "dataset.columns",
                    F.posexplode("dataset.rows").alias("row_idx", "cells")))
    cells = rows.select("msg_id", "pos", "row_idx", "columns",
                        F.posexplode("cells").alias("col_idx", "cell"))
    kind = F.col("cell.kind")
    return cells.select(
        "msg_id", "pos", "row_idx", "col_idx",
        F.get("columns", F.col("col_idx")).alias("column"),
        F.when(kind.isin("int", "long"), F.col("cell.long")).alias("value_long"),
        F.when(kind.isin("float", "double"), F.col("cell.double")).alias("value_double"),
        F.col("cell.bool").alias("value_bool"),
        F.col("cell.string").alias("value_string"),
    )


def sorted_pairs(keys: Column, values: Column) -> Column:
    """Keys zipped with values to the shorter list, as struct<key, i, value>
    sorted by key and then position (the structs' natural order)."""
    n = F.least(F.size(keys), F.size(values))
    idx = F.sequence(F.lit(0), n - 1)
    pairs = F.when(n > 0, F.transform(idx, lambda i: F.struct(
        F.get(keys, i).alias("key"), i.alias("i"), F.get(values, i).alias("value"))))
    return F.array_sort(pairs)


def last_of_sorted(pairs: Column) -> Column:
    """From pairs sorted by (key, position), the last pair of each key.

    Works inside the row (neighbour test), so no shuffle is needed.  Pass a
    column reference, not an expression: the array is read once per element."""
    return F.filter(pairs, lambda x, j: (j == F.size(pairs) - 1) | (F.get(pairs, j + 1)["key"] != x["key"]))


def explode_properties(metrics: DataFrame) -> DataFrame:
    """One row per (msg_id, pos, key); nested sets and lists as JSON."""
    kept = (metrics.filter(F.col("prop_keys").isNotNull())
            .select("msg_id", "pos", sorted_pairs(F.col("prop_keys"), F.col("prop_values")).alias("_pairs"))
            .select("msg_id", "pos", F.explode(last_of_sorted(F.col("_pairs"))).alias("p")))
    kind = F.col("p.value.kind")
    return kept.select(
        "msg_id", "pos", F.col("p.key").alias("key"), kind.alias("value_kind"),
        F.when(kind.isin("int", "long"), F.col("p.value.long")).alias("value_long"),
        F.when(kind.isin("float", "double"), F.col("p.value.double")).alias("value_double"),
        F.col("p.value.bool").alias("value_bool"),
        F.col("p.value.string").alias("value_string"),
        F.col("p.value.json").alias("value_json"),
    )


def derive_once(rows: DataFrame, keys: tuple, **derived: Column) -> DataFrame:
    """Add columns that depend on ``keys`` alone; later ones may use earlier ones.

    Messages repeat the names of their devices and metrics all the time, and paths
    take a Python step and many patterns.  So they are derived once per distinct
    ``keys`` and joined back null-safely."""
    known = rows.select(*keys).distinct()
    for name, column in derived.items():
        known = known.withColumn(name, column)
    known = known.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [rows[k].eqNullSafe(known[f"_{k}"]) for k in keys]
    return rows.join(known, same).drop(*(f"_{k}" for k in keys))


DIMENSIONS = ("country", "business_unit", "plant")


def _usable_text(m: Column) -> Column:
    kind = m["value_kind"]
    return F.when(kind == "string", F.when(py_strip(m["value_string"]) != "", py_strip(m["value_string"]))) \
        .otherwise(m["value_text"])


def dimensions_of(metrics_array: Column) -> list[Column]:
    """country, business_unit, plant from an array of decoded metrics: the first
    metric whose whole name matches (ignoring case) with a usable value."""
    def matcher(dim):
        return lambda m: (F.lower(m["name"]) == F.lit(dim)) & _usable_text(m).isNotNull()

    return [_usable_text(F.get(F.filter(metrics_array, matcher(d)), 0)).alias(d) for d in DIMENSIONS]


def extract_dimensions(decoded: DataFrame) -> DataFrame:
    """Dimensions per decodable message.  Looks inside each chunk's metric
    array first, then keeps the earliest chunk that had a hit, so a large
    birth is not gathered in one place."""
    per_chunk = decoded.filter(F.col("ok")).select("msg_id", "chunk", *dimensions_of(F.col("metrics")))
    aggs = [F.min_by(F.col(d), F.when(F.col(d).isNotNull(), F.col("chunk"))).alias(d) for d in DIMENSIONS]
    return per_chunk.groupBy("msg_id").agg(*aggs)


def frames(messages: DataFrame, decoded: DataFrame | None = None) -> DataFrame:
    """Messages that parse and decode, with topic parts and the dimensions."""
    parsed = parse_topics(messages).filter(F.col("reject_reason").isNull()).drop("reject_reason", "payload")
    dec = decoded if decoded is not None else decode_chunks(parse_topics(messages)
                                                           .filter(F.col("reject_reason").isNull()))
    dims = extract_dimensions(dec)
    return parsed.join(dims, "msg_id")


def gate_frames(frames_df: DataFrame, topics: DataFrame | None = None) -> DataFrame:
    """Accept frames with a device, a device path and all three dimensions;
    ``reject_reason`` names the first failed check.

    Paths are derived once per distinct (group, edge, device), a small table
    next to the frames, and joined back null-safely, so the Python NFC step
    runs per device instead of per message.  ``topics``, the parsed topics of
    the same messages, names the devices without decoding payloads again."""
    triples = (frames_df if topics is None else topics).select("group_id", "edge", "device").distinct()
    known = triples.select(
        F.col("group_id").alias("_g"), F.col("edge").alias("_e"), F.col("device").alias("_d"),
        paths.device_path(F.col("group_id"), F.col("edge"), F.col("device")).alias("device_path"))
    same = (frames_df["group_id"].eqNullSafe(known["_g"]) & frames_df["edge"].eqNullSafe(known["_e"])
            & frames_df["device"].eqNullSafe(known["_d"]))
    df = frames_df.join(known, same, "left").drop("_g", "_e", "_d")
    reason = (F.when(F.coalesce(F.col("device"), F.lit("")) == "", "no_device")
              .when(F.col("device_path").isNull(), "no_device_path")
              .when(F.col("country").isNull(), "no_country")
              .when(F.col("business_unit").isNull(), "no_business_unit")
              .when(F.col("plant").isNull(), "no_plant"))
    return df.withColumn("reject_reason", reason).withColumn("accepted", F.col("reject_reason").isNull())


def device_paths(messages: DataFrame) -> DataFrame:
    """Canonical path of every distinct (group, edge, device) named by a topic."""
    devs = (parse_topics(messages.select("msg_id", "topic"))
            .filter(F.col("reject_reason").isNull() & F.col("device").isNotNull())
            .select("group_id", "edge", "device").distinct())
    return devs.withColumn("uns_path", paths.device_path(F.col("group_id"), F.col("edge"), F.col("device")))
