"""Paths, rename chains, the alias-miss report and arrival-lag percentiles
against plain-Python readings of their rules, on the small scale and on the
copy with odd rows."""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tagloom.functions.sparkplug import decode_payload
from tagloom.jobs import messages, reports

from .test_aliases_plain import _topic, plain_requests, plain_resolution


def _rows(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def _sf(request, which):
    return request.getfixturevalue(which)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_alias_miss_report(spark, request, which):
    folder = _sf(request, which)
    names, misses = plain_resolution(folder)
    rows = {r["msg_id"]: r for r in _rows(folder, "spb_messages")}
    per_edge = defaultdict(lambda: [0, set(), 0])
    for msg_id, pos, name, miss in names:
        if miss:
            g, _, e, _ = _topic(rows[msg_id]["topic"])
            per_edge[(g, e)][0] += 1
            per_edge[(g, e)][1].add(int(name.split(":", 1)[1]))
    for g, e, d, t, topic in plain_requests(misses):
        if (g, e) in per_edge:
            per_edge[(g, e)][2] += 1
    want = {k: (v[0], len(v[1]), v[2]) for k, v in per_edge.items()}
    got = {(r.group_id, r.edge): (r.misses, r.missing_aliases, r.requests)
           for r in messages.alias_miss_report(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["small", "odd"])
def test_arrival_lag_percentiles_are_within_one_percent(spark, request, which):
    folder = _sf(request, which)
    lags = defaultdict(list)
    for msg in _rows(folder, "spb_messages"):
        parts = _topic(msg["topic"])
        if parts is None:
            continue
        p, _, _ = decode_payload(msg["payload"] or b"")
        if p is None or not p.HasField("timestamp"):
            continue
        received_ms = msg["received_at"].timestamp() * 1000
        lags[(parts[0], parts[2])].append(math.floor(received_ms) - p.timestamp)
    got = {(r.group_id, r.edge): r for r in reports.arrival_lag_percentiles(spark, folder).collect()}
    assert set(got) == set(lags)
    for key, values in lags.items():
        values.sort()
        n = len(values)
        r = got[key]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            exact = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-6]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(1, 0.01 * n), (key, q, v)
