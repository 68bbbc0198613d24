"""Alias registry, alias resolution as of each message, and throttled
rebirth requests for aliases that cannot be resolved."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from ..functions import json as J
from . import messages as M
from .changes import with_bursts

SCOPE = ("group_id", "edge", "device")


TOPIC_COLUMNS = ("received_at", "group_id", "msg_type", "edge", "device")


def topic_metrics(messages: DataFrame, decoded: DataFrame | None = None) -> DataFrame:
    """Metric rows of messages that parse and decode, with their topic parts.

    The topic parts ride through the decoder with each message, so no join
    back on msg_id is needed; a ``decoded`` frame made without them is joined
    to the parsed topics instead."""
    parsed = M.parse_topics(messages).filter(F.col("reject_reason").isNull())
    if decoded is None:
        decoded = M.decode_chunks(parsed, keep=TOPIC_COLUMNS)
    if all(c in decoded.columns for c in TOPIC_COLUMNS):
        return M.metric_rows(decoded, *TOPIC_COLUMNS)
    heads = parsed.select("msg_id", *TOPIC_COLUMNS)
    return M.metric_rows(decoded).join(heads, "msg_id")


def definitions(metrics: DataFrame) -> DataFrame:
    """Alias definitions carried by births: NBIRTH (and DBIRTH without a device)
    define node scope (device null), DBIRTH with a device that device's scope."""
    births = metrics.filter(F.col("msg_type").isin("NBIRTH", "DBIRTH"))
    scope_dev = F.when((F.col("msg_type") == "DBIRTH") & F.col("device").isNotNull(), F.col("device"))
    return (births.filter((F.coalesce(F.col("name"), F.lit("")) != "") & (F.col("alias") > 0))
            .withColumn("device", scope_dev))


def _sorted_props():
    return M.sorted_pairs(F.coalesce(F.col("prop_keys"), F.array().cast("array<string>")),
                          F.coalesce(F.col("prop_values"), F.array().cast(f"array<{_prop_ddl()}>")))


def _props_json(pairs_col):
    pairs = M.last_of_sorted(pairs_col)
    entries = F.transform(pairs, lambda p: F.struct(p["key"].alias("key"), J.literal(
        p["value"]["kind"], p["value"]["long"], p["value"]["double"], p["value"]["bool"],
        p["value"]["string"], p["value"]["json"]).alias("json")))
    return J.object_from_entries(entries)


def _prop_ddl():
    from ..functions.sparkplug import PROP_DDL
    return PROP_DDL


def build_alias_registry(metrics: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Latest definition per (group_id, edge, device, alias) by (msg_id, pos).

    ``prior`` is an earlier registry with the same columns; a newer birth
    overwrites only the aliases it names.  Properties are rendered as JSON
    only for the winning definition of each alias."""
    defs = definitions(metrics).select(
        *SCOPE, "alias", "name", "datatype", "msg_id", "pos", "prop_keys", "prop_values",
        F.lit(None).cast("string").alias("props"))
    if prior is not None:
        defs = defs.unionByName(prior.withColumn("pos", F.lit(-1)), allowMissingColumns=True)
    info = F.struct("name", "datatype", "msg_id", "props", "prop_keys", "prop_values")
    reg = defs.groupBy(*SCOPE, "alias").agg(F.max_by(info, F.struct("msg_id", "pos")).alias("d"))
    reg = reg.select(*SCOPE, "alias", "d.*").withColumn("_pairs", _sorted_props())
    return reg.select(*SCOPE, "alias", "name", "datatype", "msg_id",
                      F.coalesce(F.col("props"), _props_json(F.col("_pairs"))).alias("props"))


def definition_intervals(defs: DataFrame) -> DataFrame:
    """Per (group, edge, scope device, alias): each definition's name and the
    message range it governs, from its own message (a birth applies to its
    whole message) up to the next other name.  The last definition by pos
    wins within a message.  Births that repeat a name add no range, however
    often a node is restarted."""
    last = defs.groupBy(*SCOPE, "alias", "msg_id").agg(F.max_by("name", "pos").alias("def_name"))
    w = Window.partitionBy(*SCOPE, "alias").orderBy("msg_id")
    renamed = last.withColumn("_before", F.lag("def_name").over(w)).filter(
        F.col("_before").isNull() | (F.col("_before") != F.col("def_name"))).drop("_before")
    return renamed.withColumn("until", F.lead("msg_id").over(w))


def resolve_aliases(metrics: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Name every metric as the registry stood at its message.

    ``prior`` is a registry from earlier messages (as built by
    build_alias_registry); its entries count as defined before every message.

    Order: own non-empty name; '' when alias is 0 or unset; the device scope
    (message types starting with D); the node scope; else ``alias:{n}`` with
    ``miss`` true.  A birth's definitions count for its whole message.

    The lookup is an as-of join of alias-only uses against definition
    intervals.  Definitions come from births only, so the interval side is
    small; adaptive execution broadcasts it or splits a skewed key of the use
    side (every data message of a busy device repeats the same aliases).
    Rows that need no lookup never leave their partition."""
    own = F.coalesce(F.col("name"), F.lit("")) != ""
    needs = ~own & F.coalesce(F.col("alias") > 0, F.lit(False))
    defs = definitions(metrics).select(*SCOPE, "alias", "msg_id", "pos", "name")
    if prior is not None:
        defs = defs.unionByName(prior.select(
            *SCOPE, F.col("alias").cast("decimal(20,0)").alias("alias"), F.lit(-(2 ** 63)).alias("msg_id"),
            F.lit(-1).alias("pos"), "name"))
    iv = definition_intervals(defs)
    dev_iv = iv.filter(F.col("device").isNotNull()).select(
        F.col("group_id").alias("_dg"), F.col("edge").alias("_de"), F.col("device").alias("_dd"),
        F.col("alias").alias("_da"), F.col("msg_id").alias("_dfrom"), F.col("until").alias("_duntil"),
        F.col("def_name").alias("_dname"))
    node_iv = iv.filter(F.col("device").isNull()).select(
        F.col("group_id").alias("_ng"), F.col("edge").alias("_ne"), F.col("alias").alias("_na"),
        F.col("msg_id").alias("_nfrom"), F.col("until").alias("_nuntil"), F.col("def_name").alias("_nname"))
    uses = metrics.filter(needs)
    dev_hit = ((F.col("group_id") == F.col("_dg")) & (F.col("edge") == F.col("_de"))
               & (F.col("device") == F.col("_dd")) & (F.col("alias") == F.col("_da"))
               & F.col("msg_type").startswith("D") & (F.col("msg_id") >= F.col("_dfrom"))
               & (F.col("_duntil").isNull() | (F.col("msg_id") < F.col("_duntil"))))
    node_hit = ((F.col("group_id") == F.col("_ng")) & (F.col("edge") == F.col("_ne"))
                & (F.col("alias") == F.col("_na")) & (F.col("msg_id") >= F.col("_nfrom"))
                & (F.col("_nuntil").isNull() | (F.col("msg_id") < F.col("_nuntil"))))
    looked = uses.join(dev_iv, dev_hit, "left").join(node_iv, node_hit, "left")
    found = F.coalesce(F.col("_dname"), F.col("_nname"))
    alias_txt = F.concat(F.lit("alias:"), F.col("alias").cast("string"))
    resolved_uses = looked.select(*metrics.columns, F.coalesce(found, alias_txt).alias("resolved_name"),
                                  found.isNull().alias("miss"))
    plain = metrics.filter(~needs).select(
        *metrics.columns, F.when(own, F.col("name")).otherwise(F.lit("")).alias("resolved_name"),
        F.lit(False).alias("miss"))
    return plain.unionByName(resolved_uses)


def _throttle_scan(throttle_us: int):
    def scan(batches):
        key, last = None, None
        for pdf in batches:
            emit = []
            for *k, t in zip(pdf["group_id"], pdf["edge"], pdf["device"], pdf["run"], pdf["t"]):
                if k != key:
                    key, last = k, None
                if last is None or t - last >= throttle_us:
                    last = t
                    emit.append(True)
                else:
                    emit.append(False)
            out = pdf[pd.Series(emit, index=pdf.index, dtype=bool)]
            if len(out):
                yield out
    return scan


def rebirth_requests(misses: DataFrame, throttle: int = 60) -> DataFrame:
    """Throttled rebirth requests per (group_id, edge, device) scope.

    A miss at time t emits a request unless one was emitted less than
    ``throttle`` seconds before.  After a gap of that length the rule starts
    afresh, so each scope is cut there and its runs are scanned in different
    tasks, each in order by one Arrow stream."""
    misses = misses.select(*SCOPE, F.to_json(F.struct(*SCOPE)).alias("uns_path"), F.col("received_at").alias("arrived_at"),
                           F.lit(0).alias("lsn"), F.lit(0).alias("pos")).distinct()
    times = (with_bursts(misses, throttle)
             .select(*SCOPE, F.unix_micros("first_seen").alias("run"), F.unix_micros("arrived_at").alias("t"))
             .repartition(*SCOPE, "run").sortWithinPartitions(*SCOPE, "run", "t"))
    schema = "group_id string, edge string, device string, run bigint, t bigint"
    emitted = times.mapInPandas(_throttle_scan(throttle * 1_000_000), schema)
    return emitted.select(
        *SCOPE, F.timestamp_micros("t").alias("requested_at"),
        F.concat(F.lit("spBv1.0/"), F.col("group_id"), F.lit("/"), F.col("edge"), F.lit("/command/rebirth"))
        .alias("topic"))


def alias_miss_report(resolved: DataFrame, requests: DataFrame) -> DataFrame:
    """Per edge node: unresolved uses, distinct missing aliases, rebirth requests."""
    misses = (resolved.filter("miss").groupBy("group_id", "edge")
              .agg(F.count("*").alias("misses"), F.countDistinct("alias").alias("missing_aliases")))
    reqs = requests.groupBy("group_id", "edge").agg(F.count("*").alias("requests"))
    return (misses.join(reqs, ["group_id", "edge"], "left")
            .select("group_id", "edge", "misses", "missing_aliases",
                    F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests")))
