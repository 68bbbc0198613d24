"""Births made up for the tests: what they would change, what they no longer declare,
and the dump of all frames."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tagloom.functions.sparkplug import encode_payload
from tagloom.jobs import messages as jobs, pipelines
from tagloom.plans import ingest
from tagloom.session import new_output_dir
from tagloom.sources.store import CatalogStore
from tagloom.sources.tables import SCHEMAS, Catalog

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
WHERE = [{"name": n, "string_value": "X"} for n in ("country", "business_unit", "plant")]


def births(spark, *declared):
    """One birth of the same device per list of metrics."""
    return spark.createDataFrame(
        [(i, T0 + dt.timedelta(hours=i), "spBv1.0/G/DBIRTH/E/D", encode_payload(metrics=[*WHERE, *metrics]))
         for i, metrics in enumerate(declared, 1)], SCHEMAS["spb_messages"])


def speed(**properties):
    return {"name": "speed", "int_value": 1, "properties": list(properties.items())}


def test_dry_run_shows_only_changes(spark, small):
    store = CatalogStore(new_output_dir(spark, "test_dry_run"), Catalog.read(spark, small))
    first = births(spark, [speed(limit=5, unit="m/s", note=" ")])

    def changes(messages):
        found = ingest.dry_run(messages, store.read(), new_output_dir(spark, "test_dry_run"))
        return sorted((r.key, r.status, r.type, r.old_json, r.new_json) for r in found.collect())

    new = [("limit", "inserted", "int", None, "5"), ("unit", "inserted", "string", None, '"m/s"')]
    assert changes(first) == new
    ingest.ingest(first, store, batch="1")
    assert changes(first) == []
    assert changes(births(spark, [speed(limit=6)], [speed(limit=7, unit="m/s")])) == [("limit", "updated", "int", "5", "7")]


def test_retired_metrics(spark, small):
    store = CatalogStore(new_output_dir(spark, "test_retired"), Catalog.read(spark, small))
    old = {"name": "old", "int_value": 1}
    messages = births(spark, [speed(), old], [speed(), old], [speed()])
    ingest.ingest(messages, store, batch="1")
    now = store.read()
    found = ingest.retired_metrics(messages, now.devices, now.metrics, new_output_dir(spark, "test_retired")).collect()
    assert [(r.uns_path, r.birth_msg_id, r.last_declared_msg_id) for r in found] == [("G/E/D/old", 3, 2)]


def test_frame_dump_holds_everything(spark, small):
    audit = pipelines.frame_dump_audit(spark, small)
    totals = audit.agg(*[F.sum(c) for c in ("metrics", "properties", "cells")]).first()
    accepted = jobs.parse_topics(spark, small).filter("reject_reason IS NULL").select("msg_id")
    assert tuple(totals) == tuple(job(spark, small).join(accepted, "msg_id").count() for job in (
        jobs.project_metrics, jobs.explode_properties, jobs.explode_datasets))
    assert audit.agg(F.sum("frames")).first()[0] == jobs.decode_payloads(spark, small).filter("ok").join(
        accepted, "msg_id").count()
