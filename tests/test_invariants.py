"""Invariants of the catalog jobs: a second load of the same births changes
nothing, and a load leaves no constraint violations behind."""

from __future__ import annotations

from tagloom.operators import history as H
from tagloom.sources.tables import read_table


def test_cascade_delete_removes_dependents(spark, small):
    import os

    import pyarrow.parquet as pq

    from tagloom.jobs import reports

    def rows(t):
        return pq.read_table(os.path.join(small, f"{t}.parquet")).to_pylist()

    devices, metrics = rows("devices"), rows("metrics")
    device_ids = [devices[0]["device_id"], -1]
    metric_ids = [m["metric_id"] for m in metrics if m["device_id"] != devices[0]["device_id"]][:2]
    gone_metrics = {m["metric_id"] for m in metrics if m["device_id"] in device_ids} | set(metric_ids)
    want = {
        "devices": sum(d["device_id"] in device_ids for d in devices),
        "metrics": sum(m["metric_id"] in gone_metrics for m in metrics),
        "metric_properties": sum(p["metric_id"] in gone_metrics for p in rows("metric_properties")),
        "metric_versions": sum(v["metric_id"] in gone_metrics for v in rows("metric_versions")),
        "metric_path_lineage": sum(x["metric_id"] in gone_metrics for x in rows("metric_path_lineage")),
    }
    got = {r.table_name: (r.removed, r.remaining)
           for r in reports.cascade_delete(spark, small, device_ids, metric_ids).collect()}
    assert {t: v[0] for t, v in got.items()} == want
    assert got["metrics"][1] == len(metrics) - want["metrics"]


def test_lineage_records_each_rename_once(spark):
    # Merge results made up for the test: a metric keeping its path, one renamed, and one renamed again
    # to a path already recorded for it.
    merged = spark.createDataFrame(
        [(1, "a/b", "a/b"), (2, "a/new", "a/old"), (3, "a/c2", "a/c1"), (3, "a/c2", "a/c1"), (4, "x", " ")],
        "metric_id bigint, uns_path string, previous_uns_path string")
    stored = spark.createDataFrame(
        [(7, 3, "a/c1", "a/c2", None)],
        "lineage_id bigint, metric_id bigint, old_uns_path string, new_uns_path string, changed_at timestamp")
    new = H.append_lineage(stored, H.renames(merged), at="2026-03-16 00:00:00").collect()
    assert [(r.metric_id, r.old_uns_path, r.new_uns_path) for r in new] == [(2, "a/old", "a/new")]
    assert new[0].lineage_id > 7
