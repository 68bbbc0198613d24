"""Totals of the sync stages against the jobs whose results they count."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagloom.functions.sparkplug import decode_batches, encode_payload
from tagloom.jobs import changes, pipelines, publish


def test_totals_match_the_jobs(spark, small):
    got = {r.measure: r.value for r in pipelines.sync_stats(spark, small).collect()}
    decoded, diffs = changes.decode_changes(spark, small), publish.normalize_diffs(spark, small)
    routed = publish.route_outcomes(spark, small)
    assert got["changes"] == decoded.filter("NOT reject").count()
    assert got["decode_errors"] == decoded.filter("reject").count()
    assert got["payloads"] == diffs.count()
    assert got["payload_errors"] == diffs.filter("reject_reason IS NOT NULL").count()
    assert got["requests"] == routed.count()
    assert got["failures"] == routed.filter("status = 'dead'").count()
    assert got["dead_letters"] == routed.agg(F.sum("dead_diffs")).first()[0]
    assert got["collisions"] == (changes.tag_collisions(spark, small).agg(F.sum("collisions")).first()[0] or 0)


def test_every_request_is_delivered_once(spark, small):
    outcomes = publish.deliver_requests(spark, small)
    assert outcomes.count() == outcomes.select("lane", "batch_no").distinct().count() > 0
    assert outcomes.filter("http_status <> 200").count() == 0


def test_large_births_leave_in_parts():
    import pyarrow as pa
    payload = encode_payload(metrics=[{"name": f"m{i}", "int_value": i} for i in range(2500)])
    batch = pa.RecordBatch.from_pydict({"msg_id": [1, 2], "payload": [payload, encode_payload()]})
    parts = list(decode_batches([batch], chunk_size=1000))
    sizes = [[len(m or []) for m in p["metrics"].to_pylist()] for p in parts]
    assert sizes == [[1000], [1000], [500, 0]]
