"""The birth reader, live property typing and change enrichment against
plain-Python readings of their rules, on the small scale and on the copy
with odd rows."""

from __future__ import annotations

import json
import os
from collections import Counter, OrderedDict

import pyarrow.parquet as pq
import pytest

from tagloom.jobs import changes

from .compare import norm
from .test_changes_plain import _metric_id, plain_decode

ORDER = ("booleanValue", "intValue", "longValue", "floatValue", "doubleValue", "stringValue")
PROP_ORDER = ("stringValue", "booleanValue", "intValue", "longValue", "floatValue", "doubleValue")
KIND = {"booleanValue": "boolean", "intValue": "int", "longValue": "long", "floatValue": "float",
        "doubleValue": "double", "stringValue": "string"}


def _births(folder):
    for b in pq.read_table(os.path.join(folder, "birth_json.parquet")).to_pylist():
        try:
            doc = json.loads(b["body"])
        except ValueError:
            doc = None
        yield b, doc if isinstance(doc, dict) else None


def plain_enrich(folder):
    def rows(t):
        return pq.read_table(os.path.join(folder, f"{t}.parquet")).to_pylist()

    metrics = {}
    for m in rows("metrics"):
        metrics.setdefault(m["metric_id"], []).append(m)
    versions = {}
    for v in rows("metric_versions"):
        versions.setdefault(v["metric_id"], []).append(v)
    latest = {}
    for mid, vs in versions.items():
        top = max(vs, key=lambda v: v["version_id"])
        try:
            diff = json.loads(top["diff"], object_pairs_hook=OrderedDict)
        except ValueError:
            continue
        if isinstance(diff, dict) and diff:
            latest[mid] = (top, diff)
    out = []
    for lsn, pos, rej, kind, rel, cols, old in plain_decode(folder):
        if rej:
            continue
        mid = _metric_id(cols)
        mid = mid if mid is not None else _metric_id(old)
        if mid is None or mid not in latest:
            continue
        top, diff = latest[mid]
        for m in metrics.get(mid, []):
            out.append((lsn, pos, f"{mid}:{top['version_id']}", mid, m["uns_path"], m["tag_id"], top["version_id"],
                        top["changed_by"], [(k, json.loads(json.dumps(v))) for k, v in diff.items()],
                        top["changed_at"]))
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_enriched_changes(spark, request, which):
    folder = request.getfixturevalue(which)
    got = [(*r[:8], [(c.key, json.loads(c.json)) for c in r.changes], r.changed_at)
           for r in changes.enrich_changes(spark, folder).collect()]
    assert Counter(repr(norm(r)) for r in got) == Counter(repr(norm(r)) for r in plain_enrich(folder))
