"""Broker messages to catalog.

parse topics -> decode payloads -> resolve aliases -> derive paths -> gate
frames and metrics -> merge devices, metrics (on device and name) and typed
properties -> versions for changed properties and lineage for renames.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, functions as F

from ..functions import paths
from ..functions.tagid import tag_id
from ..functions.text import py_strip
from ..operators import aliases as A, catalog as C, messages as M
from ..plans.bulk_load import store_merges
from ..sources.store import CatalogStore, write_once
from ..sources.tables import Catalog


def inferred_datatype() -> F.Column:
    k = F.col("value_kind")
    return (F.when(k == "boolean", "boolean")
            .when(k.isin("int", "long"), F.when(F.col("value_long").between(-2147483648, 2147483647), "int")
                  .otherwise("long"))
            .when(k.isin("float", "double"), "double").otherwise("string"))


def stages(messages: DataFrame, work: str, prior_aliases: DataFrame | None = None):
    """Resolved metric rows and gated frames.  Decoded chunks are written below
    ``work`` and read back in parts of a fixed size, however many messages there are.
    ``prior_aliases`` is the alias registry left by earlier messages."""
    parsed = M.parse_topics(messages).filter(F.col("reject_reason").isNull())
    dec = write_once(M.decode_chunks(parsed, keep=A.TOPIC_COLUMNS), f"{work}/decoded")
    resolved = A.resolve_aliases(A.topic_metrics(messages, dec), prior_aliases)
    gated = M.gate_frames(M.frames(messages, dec))
    return resolved, gated


def gate_metrics(resolved: DataFrame, gated: DataFrame, datatype: str = "infer") -> DataFrame:
    """Metrics of accepted frames with a resolved name, a path and a datatype."""
    acc = gated.filter("accepted").select("msg_id", "device_path", "landed_at" if "landed_at" in gated.columns
                                          else F.col("received_at").alias("landed_at"))
    m = resolved.join(acc, "msg_id").filter((F.col("resolved_name") != "") & ~F.col("miss"))
    m = m.withColumn("uns_path", paths.metric_path_under(F.col("device_path"), F.col("resolved_name"))) \
        .filter(F.col("uns_path").isNotNull())
    if datatype == "strict":
        # Strict ingest stores only metrics that declare a textual datatype.
        # Wire payloads declare numeric datatype codes, so no metric passes.
        m = m.filter(F.col("datatype").cast("string").rlike("[^0-9]"))
        chosen = F.col("datatype").cast("string")
    else:
        chosen = inferred_datatype()
    return m.withColumn("catalog_datatype", chosen).withColumn(
        "tag_id", tag_id(F.col("uns_path")))


def live_properties(metrics: DataFrame) -> DataFrame:
    """Typed properties (live policy) of gated metrics."""
    props = M.explode_properties(metrics.select("msg_id", "pos", "prop_keys", "prop_values"))
    k = F.col("value_kind")
    s = py_strip(F.col("value_string"))
    ptype = (F.when(k == "boolean", "boolean")
             .when(k.isin("int", "long"),
                   F.when(F.col("value_long") > F.lit(9223372036854775807), F.lit(None))
                   .when(F.col("value_long").between(-2147483648, 2147483647), "int").otherwise("long"))
             .when(k.isin("float", "double"), "double")
             .when((k == "string") & (s != ""), "string"))
    typed = props.withColumn("type", ptype).filter(F.col("type").isNotNull()).select(
        "msg_id", "pos", "key", "type", F.col("value_long").cast("bigint").alias("value_long"), "value_double",
        F.when(k == "string", s).alias("value_string"), "value_bool", F.lit(0).alias("prop_idx"))
    return typed.join(metrics.select("msg_id", "pos", "uns_path", "landed_at"), ["msg_id", "pos"])


def ingest(messages: DataFrame, store: CatalogStore, at=None, batch: str | None = None) -> Catalog:
    """Ingest messages into the stored catalog, and remember the aliases that their
    births define for later batches."""
    batch = batch or uuid.uuid4().hex

    def keep(df: DataFrame, name: str) -> DataFrame:
        return write_once(df, f"{store.work(batch)}/{name}")

    catalog, prior = store.read(), store.aliases()
    resolved, gated = stages(messages, store.work(batch), prior)
    gated = keep(gated, "frames")
    resolved = keep(resolved.drop("dataset", "value_bytes"), "resolved")
    frames = gated.filter("accepted")
    devices_in = frames.select("group_id", "edge", "device", "country", "business_unit", "plant",
                               F.col("device_path").alias("uns_path"), F.col("received_at").alias("landed_at"),
                               F.col("msg_id").alias("file_id"))
    dev = keep(C.merge_devices(catalog.devices, devices_in, at=at, batch=batch), "device_merge")
    metrics = gate_metrics(resolved, gated)
    inc = metrics.select("device_path", F.col("resolved_name").alias("name"), "uns_path",
                         F.col("catalog_datatype").alias("datatype"), "landed_at", F.col("msg_id").alias("file_id"),
                         "pos")
    met = keep(C.merge_metrics_bulk(catalog.metrics, C.device_rows(dev), inc, at=at, batch=batch), "metric_merge")
    props_in = live_properties(metrics).withColumn("file_id", F.col("msg_id"))
    pm = keep(C.merge_properties(catalog.metric_properties, C.metric_rows(met), props_in, at=at), "property_merge")
    store_merges(store, catalog, dev, met, pm, batch, at)
    store.define_aliases(A.build_alias_registry(resolved), batch)
    return store.read()


def declared_metrics(messages: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """Accepted births, and the metrics that each declares with their paths.  Only
    births define aliases, so no other message is decoded."""
    births = M.parse_topics(messages).filter(F.col("msg_type").isin("NBIRTH", "DBIRTH")).select(messages.columns)
    resolved, gated = stages(births, work)
    accepted = write_once(gated.filter("accepted"), f"{work}/births")
    named = resolved.filter((F.col("resolved_name") != "") & ~F.col("miss")).join(accepted.select("msg_id"), "msg_id")
    path = paths.metric_path(F.col("group_id"), F.col("edge"), F.col("device"), F.col("resolved_name"))
    metrics = write_once(named.select("msg_id", "pos", path.alias("uns_path"), "prop_keys", "prop_values",
                                      F.col("received_at").alias("landed_at")).filter(F.col("uns_path").isNotNull()),
                         f"{work}/metrics")
    return accepted, metrics


def dry_run(messages: DataFrame, catalog: Catalog, work: str) -> DataFrame:
    """Properties that the landed births would add or change; the catalog stays as it is."""
    _, metrics = declared_metrics(messages, work)
    chosen = metrics.join(M.filter_topics(messages).select("msg_id"), "msg_id", "left_semi")
    merged = C.merge_properties(catalog.metric_properties, catalog.metrics, live_properties(chosen),
                                order=("msg_id", "pos", "prop_idx"))
    return merged.filter(F.col("status").isin("inserted", "updated")).select(
        "uns_path", "key", "status", "type", C.value_json("old_").alias("old_json"), C.value_json().alias("new_json"))


def retired_metrics(messages: DataFrame, devices: DataFrame, metrics: DataFrame, work: str) -> DataFrame:
    """Stored metrics that the latest birth of their device does not declare any more."""
    births, declared = declared_metrics(messages, work)
    births = births.filter((F.col("msg_type") == "DBIRTH") & F.col("device").isNotNull()).select(
        "msg_id", F.col("device_path").alias("path"), "received_at")
    latest = births.groupBy("path").agg(F.max("msg_id").alias("birth_msg_id"))
    last = declared.join(births, "msg_id").groupBy("path", "uns_path").agg(
        F.max("msg_id").alias("last_declared_msg_id"), F.max_by("received_at", "msg_id").alias("last_declared_at"))
    stored = metrics.select("metric_id", "device_id", "uns_path").join(
        devices.select("device_id", F.col("uns_path").alias("path")), "device_id").join(latest, "path")
    return stored.join(last, ["path", "uns_path"], "left").filter(
        F.col("last_declared_msg_id").isNull() | (F.col("last_declared_msg_id") < F.col("birth_msg_id"))).select(
        "metric_id", "uns_path", "birth_msg_id", "last_declared_msg_id", "last_declared_at")
