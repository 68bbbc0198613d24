"""Broker messages built in the test (made up for it): decoding, aliases and
rebirth throttling."""

from __future__ import annotations

import datetime as dt
import gzip
import zlib

import pytest
from pyspark.sql import functions as F

from tagloom.functions.sparkplug import encode_payload, gunzip
from tagloom.operators import aliases as A, messages as M

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _messages(spark, rows):
    data = [(i, T0 + dt.timedelta(seconds=s), topic, payload) for i, (s, topic, payload) in enumerate(rows, 1)]
    return spark.createDataFrame(data, "msg_id bigint, received_at timestamp, topic string, payload binary")


def test_gzip_envelopes_and_rejects(spark):
    inner = encode_payload(timestamp=5, metrics=[{"name": "motor_speed", "alias": 1, "int_value": 42}])
    by_uuid = encode_payload(uuid="SPBV1.0_COMPRESSED", body=gzip.compress(inner))
    by_metric = encode_payload(body=gzip.compress(inner), metrics=[{"name": "algorithm", "string_value": "GZIP"}])
    marker_only = encode_payload(uuid="SPBV1.0_COMPRESSED", metrics=[{"name": "outer", "int_value": 1}])
    truncated = inner[:-3]
    msgs = _messages(spark, [(0, "spBv1.0/G/DDATA/E/D", p) for p in (by_uuid, by_metric, marker_only, truncated)])
    heads = {r.msg_id: r for r in M.decode_payloads(msgs).collect()}
    assert heads[1].ok and heads[1].compressed and heads[2].ok and heads[2].compressed
    assert heads[3].ok and heads[3].metric_count == 1
    assert not heads[4].ok and heads[4].reject_reason
    mets = {(r.msg_id, r.name): r for r in M.project_metrics(msgs).collect()}
    assert int(mets[(1, "motor_speed")].value_long) == 42
    assert int(mets[(2, "motor_speed")].alias) == 1
    assert (3, "outer") in mets


def test_gzip_bodies():
    body = gzip.compress(b"first") + gzip.compress(b"second")
    assert gunzip(body) == b"firstsecond"
    assert gunzip(body + b"padding") == b"firstsecond"
    for broken in (b"", b"plain", zlib.compress(b"deflated"), body[:-3]):
        with pytest.raises((EOFError, zlib.error)):
            gunzip(broken)


def test_datasets_and_nested_properties(spark):
    payload = encode_payload(metrics=[{
        "name": "table", "dataset": {"columns": ["pressure", "temperature"],
                                     "rows": [[("int_value", 10), ("double_value", 21.5)],
                                              [("int_value", 12), ("double_value", 22.1)]]},
        "properties": [("unit", "kW"), ("unit", "W"), ("limit", 9.5)]}])
    msgs = _messages(spark, [(0, "spBv1.0/G/DDATA/E/D", payload)])
    dec = M.decode_chunks(msgs)
    cells = sorted((r.row_idx, r.column, r.value_long, r.value_double)
                   for r in M.explode_datasets(M.metric_rows(dec)).collect())
    assert [(c[0], c[1]) for c in cells] == [(0, "pressure"), (0, "temperature"), (1, "pressure"), (1, "temperature")]
    assert int(cells[0][2]) == 10 and abs(cells[3][3] - 22.1) < 1e-9
    props = {r.key: r for r in M.explode_properties(M.metric_rows(dec)).collect()}
    assert props["unit"].value_string == "W"
    assert props["limit"].value_double == 9.5


def _birth(names):
    return encode_payload(metrics=[{"name": n, "alias": a, "int_value": 0} for a, n in names])


def _data(aliases):
    return encode_payload(metrics=[{"alias": a, "int_value": 1} for a in aliases])


def test_aliases_resolve_device_then_node_then_miss(spark):
    msgs = _messages(spark, [
        (0, "spBv1.0/G/NBIRTH/E", _birth([(5, "node_temp"), (8, "node_only")])),
        (1, "spBv1.0/G/DBIRTH/E/D", _birth([(5, "device_temp")])),
        (2, "spBv1.0/G/DDATA/E/D", _data([5, 8, 9])),
    ])
    res = A.resolve_aliases(A.topic_metrics(msgs)).filter(F.col("msg_id") == 3).orderBy("pos").collect()
    assert [(r.resolved_name, r.miss) for r in res] == [("device_temp", False), ("node_only", False),
                                                       ("alias:9", True)]


def test_rebirth_throttle_is_a_greedy_scan(spark):
    msgs = _messages(spark, [(s, "spBv1.0/G/DDATA/E/D", _data([9])) for s in (1000, 1040, 1060, 1119)])
    res = A.resolve_aliases(A.topic_metrics(msgs))
    reqs = sorted(int(r.requested_at.timestamp() - T0.timestamp())
                  for r in A.rebirth_requests(res.filter("miss"), 60).collect())
    assert reqs == [1000, 1060]


def test_repeated_births_add_no_range(spark):
    names = ["speed"] * 500 + ["torque"] + ["speed"] * 499
    defs = spark.createDataFrame([("G", "E", None, 5, i, 0, n) for i, n in enumerate(names)],
                                 "group_id string, edge string, device string, alias int, msg_id bigint, pos int, name string")
    ranges = sorted((r.msg_id, r.until, r.def_name) for r in A.definition_intervals(defs).collect())
    assert ranges == [(0, 500, "speed"), (500, 501, "torque"), (501, None, "speed")]


def test_a_busy_scope_is_cut_at_gaps(spark):
    seconds = [0, 30, 59, 60, 119, 121, 500, 559, 560, 4000]
    misses = spark.createDataFrame([("G", "E", None, T0 + dt.timedelta(seconds=s)) for s in seconds],
                                   "group_id string, edge string, device string, received_at timestamp")
    got = sorted((r.requested_at.replace(tzinfo=dt.timezone.utc) - T0).total_seconds()
                 for r in A.rebirth_requests(misses, throttle=60).collect())
    assert got == [0, 60, 121, 500, 560, 4000]


def test_large_inputs_are_decoded_in_more_tasks(spark, small, monkeypatch):
    from tagloom import session
    from tagloom.sources.tables import read_table
    messages = read_table(spark, small, "spb_messages")
    monkeypatch.setattr(session, "TASK_BYTES", 1000)
    spread = session.spread(messages)
    assert spread.rdd.getNumPartitions() > 30 and spread.count() == messages.count()


def test_decoded_chunks_are_read_in_parts(spark):
    from tagloom.plans import ingest
    from tagloom.session import new_output_dir
    msgs = _messages(spark, [(0, "spBv1.0/G/DBIRTH/E/D", _birth([(5, "device_temp")]))])
    resolved, gated = ingest.stages(msgs, new_output_dir(spark, "test_stages"))
    for df in (resolved, gated):
        assert df.count() == 1
        # A cached part is read whole by one task, a file is not.
        assert "InMemoryTableScan" not in df._jdf.queryExecution().executedPlan().toString()


def test_values_are_derived_once_per_key(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def shout(name):
        calls.add(1)
        return "none" if name is None else name.upper()

    rows = spark.createDataFrame([(i, [None, "a", "b"][i % 3]) for i in range(300)], "id int, name string")
    got = M.derive_once(rows, ("name",), loud=shout("name"), twice=F.concat("loud", "loud")).collect()
    assert len(got) == 300 and {(r.name, r.twice) for r in got} == {(None, "nonenone"), ("a", "AA"), ("b", "BB")}
    assert calls.value <= 6
