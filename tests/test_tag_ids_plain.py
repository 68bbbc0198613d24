"""Tag ids and tag collisions against a plain-Python reading of the tag-id
rule (CRC-32 from zlib), on the small scale and on the copy with odd rows."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tagloom.jobs import changes


def plain_tag(path):
    if path is None:
        return None
    segs = [s.strip() for s in path.strip().split("/") if s != ""]
    if not segs or any(s == "" for s in segs):
        return None
    escapes, out = 0, []
    for s in segs:
        chars = []
        for c in s:
            if c.isalnum() or c in " ._-":
                chars.append(c)
            elif c.isspace():
                chars.append(" ")
                escapes += 1
            else:
                chars.append(f"_x{ord(c):04X}")
                escapes += 1
        out.append("".join(chars))
    tag = ".".join(out)
    return tag, escapes, format(zlib.crc32(tag.encode("utf-8")), "08x")


@pytest.mark.parametrize("which", ["small", "odd"])
def test_tag_ids_and_collisions_match_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    metrics = pq.read_table(os.path.join(folder, "metrics.parquet")).to_pylist()
    want = {m["metric_id"]: plain_tag(m["uns_path"]) or (None, None, None) for m in metrics}
    got = {r.metric_id: (r.tag_id, r.escapes, r.checksum) for r in changes.tag_ids(spark, folder).collect()}
    assert got == want
    events = pq.read_table(os.path.join(folder, "diff_events.parquet")).to_pylist()
    owners, counts = {}, Counter()
    for e in sorted(events, key=lambda e: (e["arrived_at"], e["lsn"], e["pos"])):
        t = plain_tag(e["uns_path"])
        if t is None:
            continue
        path = e["uns_path"].strip()
        owners.setdefault(t[0], path)
        if owners[t[0]] != path:
            counts[t[0]] += 1
    want = {tag: (owners[tag], n) for tag, n in counts.items()}
    got = {r.tag_id: (r.first_path, r.collisions) for r in changes.tag_collisions(spark, folder).collect()}
    assert got == want
