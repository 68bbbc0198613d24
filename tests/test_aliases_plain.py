"""Alias resolution and rebirth throttling against a sequential plain-Python
pass over the messages (decoded with the library's per-message codec), on
the small scale and on the copy with odd rows."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tagloom.functions.sparkplug import decode_payload
from tagloom.jobs import messages


def _topic(topic: str):
    parts = topic.split("/")
    if len(parts) < 4 or parts[0].lower() != "spbv1.0":
        return None
    return parts[1], parts[2].upper(), parts[3], parts[4] if len(parts) > 4 else None


def plain_resolution(folder: str):
    rows = pq.read_table(os.path.join(folder, "spb_messages.parquet")).to_pylist()
    registry = {}
    names, misses = [], []
    for msg in sorted(rows, key=lambda r: r["msg_id"]):
        parts = _topic(msg["topic"])
        if parts is None:
            continue
        group, mtype, edge, device = parts
        payload, _, reason = decode_payload(msg["payload"] or b"")
        if payload is None:
            continue
        if mtype in ("NBIRTH", "DBIRTH"):
            scope = device if mtype == "DBIRTH" and device is not None else None
            for m in payload.metrics:
                if m.name and m.alias > 0:
                    registry[(group, edge, scope, m.alias)] = m.name
        for pos, m in enumerate(payload.metrics):
            if m.name:
                names.append((msg["msg_id"], pos, m.name, False))
                continue
            if not m.alias:
                names.append((msg["msg_id"], pos, "", False))
                continue
            found = None
            if mtype.startswith("D") and device is not None:
                found = registry.get((group, edge, device, m.alias))
            if found is None:
                found = registry.get((group, edge, None, m.alias))
            if found is None:
                names.append((msg["msg_id"], pos, f"alias:{m.alias}", True))
                misses.append((group, edge, device, msg["received_at"]))
            else:
                names.append((msg["msg_id"], pos, found, False))
    return names, misses


def plain_requests(misses, throttle_s: int = 60):
    out = []
    by_scope = {}
    for g, e, d, t in misses:
        by_scope.setdefault((g, e, d), set()).add(t)
    for (g, e, d), times in by_scope.items():
        last = None
        for t in sorted(times):
            if last is None or (t - last).total_seconds() >= throttle_s:
                last = t
                out.append((g, e, d, t.replace(tzinfo=None), f"spBv1.0/{g}/{e}/command/rebirth"))
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_resolution_and_requests_match_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    names, misses = plain_resolution(folder)
    got = Counter(tuple(r) for r in messages.resolve_aliases(spark, folder).collect())
    assert got == Counter(names)
    got = Counter(tuple(r) for r in messages.rebirth_requests(spark, folder).collect())
    assert got == Counter(plain_requests(misses))
