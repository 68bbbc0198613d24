"""The publish path (normalized diffs, entries, batches, request bodies and
delivery outcomes) against a plain-Python reading of its rules, on the small
scale and on the copy with odd rows."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, OrderedDict

import pyarrow.parquet as pq
import pytest

from tagloom.jobs import publish

from .compare import norm


def _dumps(v):
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def plain_normalize(row):
    base = {"payload_id": row["payload_id"], "writer": row["writer"], "uns_path": None, "properties": None,
            "metadata": None, "actor": None, "version": None}
    try:
        d = json.loads(row["body"])
    except ValueError:
        return dict(base, reject_reason="bad_json")
    if not isinstance(d, dict):
        return dict(base, reject_reason="bad_json")
    path = d.get("uns_path") if d.get("uns_path") is not None else d.get("metric")
    if not isinstance(path, str) or not path.strip():
        return dict(base, reject_reason="no_path")
    changes = d.get("changes") if d.get("changes") is not None else d.get("diff")
    if isinstance(changes, dict):
        props = [(k, _dumps(v)) for k, v in changes.items()]
    elif isinstance(changes, list):
        props = [(i.get("key"), _dumps(i.get("value"))) for i in changes if isinstance(i, dict)]
    else:
        props = []
    meta = d.get("metadata") if d.get("metadata") is not None else d.get("extras")
    meta_d = meta if isinstance(meta, dict) else {}
    actor = d.get("actor") if d.get("actor") is not None else meta_d.get("latest_actor")
    version = d.get("version") if d.get("version") is not None else meta_d.get("latest_version")
    return dict(base, uns_path=path.strip(), properties=props, metadata=meta, actor=actor, version=version,
                reject_reason=None)


def _tag_id(path):
    segs = [s.strip() for s in path.strip().split("/") if s != ""]
    if not segs or any(s == "" for s in segs):
        return None
    out = []
    for s in segs:
        out.append("".join(c if (c.isalnum() or c in " ._-") else " " if c.isspace() else f"_x{ord(c):04X}"
                           for c in s))
    return ".".join(out)


def _entry_value(text):
    v = json.loads(text)
    if v is None:
        return ""
    if isinstance(v, bool):
        return "true" if v else "false"
    return v


def plain_publish(folder, at, max_tags=100, retries=6):
    rows = pq.read_table(os.path.join(folder, "diff_payloads.parquet")).to_pylist()
    diffs = [plain_normalize(r) for r in rows]
    ok = sorted((d for d in diffs if d["reject_reason"] is None), key=lambda d: d["payload_id"])
    time = at.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    entries, batches, lane_n = {}, {}, Counter()
    for d in ok:
        lane = d["writer"]
        batches[d["payload_id"]] = (lane, lane_n[lane] // max_tags)
        lane_n[lane] += 1
        tag = _tag_id(d["uns_path"])
        kept = [(k.strip(), v) for k, v in d["properties"] if k is not None and k.strip()]
        entries[d["payload_id"]] = [(tag, k, _entry_value(v)) for k, v in kept] if tag is not None else []
    bodies = {}
    for pid in sorted(batches):
        key = batches[pid]
        tags = bodies.setdefault(key, OrderedDict())
        for tag, k, v in entries[pid]:
            tags.setdefault(tag, OrderedDict())[k] = v
    requests = {}
    for key in set(batches.values()):
        tags = bodies.get(key, OrderedDict())
        props = {t: [[k, time, v, 192] for k, v in es.items()] for t, es in tags.items() if es}
        requests[key] = (len(props), sum(len(v) for v in props.values()), props)
    outcomes = pq.read_table(os.path.join(folder, "send_outcomes.parquet")).to_pylist()
    attempts = {}
    for o in {tuple(sorted(o.items())): o for o in outcomes}.values():
        attempts.setdefault((o["lane"], o["batch_no"]), []).append(o)
    sizes = Counter(batches.values())
    routed = {}
    for key, atts in attempts.items():
        last = max(atts, key=lambda a: (a["attempt"], a["finished_at"]))
        st, kind, msg = last["http_status"], last["error_kind"], last["message"] or ""
        retriable = ((st is not None and (500 <= st < 600 or st in (429, 401, 403))) or kind in ("transport", "unknown")
                     or "BadSessionToken" in msg or "sessionToken" in msg)
        if any(a["http_status"] is not None and 200 <= a["http_status"] < 300 for a in atts):
            status = "delivered"
        elif not retriable or last["attempt"] >= 1 + retries:
            status = "dead"
        else:
            status = "retry"
        routed[key] = (status, max(a["attempt"] for a in atts), sizes.get(key, 0) if status == "dead" else 0)
    return diffs, batches, requests, routed


AT = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_publish_path_matches_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    diffs, batches, requests, routed = plain_publish(folder, AT)
    got = {r.payload_id: r for r in publish.normalize_diffs(spark, folder).collect()}
    assert set(got) == {d["payload_id"] for d in diffs}
    for d in diffs:
        g = got[d["payload_id"]]
        assert g.reject_reason == d["reject_reason"], d
        assert g.uns_path == d["uns_path"], d
        assert [(p.key, json.loads(p.json)) for p in g.properties or []] == \
            [(k, json.loads(v)) for k, v in d["properties"] or []], d
        assert (json.loads(g.metadata) if g.metadata is not None else None) == d["metadata"], d
        assert (g.actor, g.version) == (d["actor"], d["version"]), d
    got = {r.payload_id: (r.lane, r.batch_no) for r in publish.assign_batches(spark, folder).collect()}
    assert got == batches
    got = {(r.lane, r.batch_no): (r.tags, r.entries, json.loads(r.body)["properties"])
           for r in publish.build_requests(spark, folder).collect()}
    assert got == requests
    got = {(r.lane, r.batch_no): (r.status, r.attempts, r.dead_diffs) for r in publish.route_outcomes(spark, folder).collect()}
    assert got == routed
