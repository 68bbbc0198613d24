"""Edit versions and the per-device catalog summary against plain-Python
readings of their rules, on the small scale and on the copy with odd rows."""

from __future__ import annotations

import json
import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tagloom.jobs import edits

from .compare import norm
from .test_text_edits_plain import plain_edit


def _rows(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_edit_versions(spark, request, which):
    folder = request.getfixturevalue(which)
    ids = defaultdict(list)
    for m in _rows(folder, "metrics"):
        ids[m["uns_path"]].append(m["metric_id"])
    stored = Counter(v["metric_id"] for v in _rows(folder, "metric_versions"))
    requests = defaultdict(dict)
    for e in _rows(folder, "property_edits"):
        reject, key, *_ = plain_edit(e)
        if reject:
            continue
        for mid in ids.get(e["metric_path"], []):
            req = requests[(mid, e["requested_at"], e["requested_by"])]
            if key not in req or req[key][0] < e["edit_id"]:
                req[key] = (e["edit_id"], plain_edit(e), "{timestamp}" in e["pair"])
    want = {}
    by_metric = defaultdict(list)
    for (mid, at, by), keys in requests.items():
        if keys:
            by_metric[mid].append((at, min(k[0] for k in keys.values()), by, keys))
    for mid, reqs in by_metric.items():
        for n, (at, _, by, keys) in enumerate(sorted(reqs, key=lambda r: (r[0], r[1])), start=1):
            want[(mid, stored[mid] + n)] = (at.replace(tzinfo=None), by if by.strip() else "system", keys)
    got = {(r.metric_id, r.version_no): r for r in edits.append_versions(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (at, by, keys) in want.items():
        g = got[k]
        assert (g.changed_at, g.changed_by) == (at, by)
        diff = json.loads(g.diff)
        assert set(diff) == set(keys)
        for key, (_, parsed, placeholder) in keys.items():
            typed = parsed[2]
            value = {"int": parsed[3], "long": parsed[3], "double": parsed[4], "boolean": parsed[5]}.get(
                typed, parsed[6])
            if isinstance(value, float) and not math.isfinite(value):
                value = "NaN" if math.isnan(value) else "Infinity" if value > 0 else "-Infinity"
            if not placeholder:
                assert repr(norm(diff[key])) == repr(norm(value)), (k, key)
