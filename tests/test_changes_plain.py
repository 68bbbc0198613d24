"""Change-log decoding and metric keys against a plain-Python reading of
the change message rules, on the small scale and on the copy with odd rows."""

from __future__ import annotations

import json
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tagloom.jobs import changes

from .compare import norm

KINDS = {"I": "insert", "U": "update", "D": "delete"}


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _named(cols):
    out = [{"name": c["name"], "value": _text(c.get("value"))}
           for c in cols or [] if isinstance(c, dict) and c.get("name") is not None]
    return out


def _parallel(names, values):
    values = list(values or [])
    return [{"name": n, "value": _text(values[i]) if i < len(values) else None} for i, n in enumerate(names or [])]


def _change(obj):
    if "kind" in obj:
        kind = obj["kind"]
    elif "action" in obj:
        if obj["action"] not in KINDS:
            return None
        kind = KINDS[obj["action"]]
    else:
        kind = "update"
    if "relation" in obj and obj["relation"] is not None:
        relation = obj["relation"]
    elif obj.get("schema") is not None and obj.get("table") is not None:
        relation = f"{obj['schema']}.{obj['table']}"
    else:
        relation = ""
    if obj.get("columns") is not None:
        cols = _named(obj["columns"])
    else:
        cols = _parallel(obj.get("columnnames"), obj.get("columnvalues"))
    if obj.get("old_columns") is not None:
        old = _named(obj["old_columns"])
    elif isinstance(obj.get("oldkeys"), dict):
        old = _parallel(obj["oldkeys"].get("keynames"), obj["oldkeys"].get("keyvalues"))
    else:
        old = _named(obj.get("identity"))
    return kind, relation, cols, old or None


def plain_decode(folder):
    rows = pq.read_table(os.path.join(folder, "change_log.parquet")).to_pylist()
    seen, out = set(), []
    for r in rows:
        if r["lsn"] in seen:
            continue
        seen.add(r["lsn"])
        try:
            doc = json.loads(r["data"])
        except ValueError:
            out.append((r["lsn"], None, True, None, None, None, None))
            continue
        items = doc if isinstance(doc, list) else [doc]
        flat = []
        for it in items:
            if not isinstance(it, dict):
                continue
            if isinstance(it.get("change"), list):
                flat.extend(c for c in it["change"] if isinstance(c, dict))
            else:
                flat.append(it)
        # pos is the change's index in the document; a change with a skipped
        # action keeps its place.
        for pos, obj in enumerate(flat):
            ch = _change(obj)
            if ch is not None:
                out.append((r["lsn"], pos, False, *ch))
    return out


def _metric_id(cols):
    for c in cols or []:
        if c["name"] == "metric_id":
            v = c["value"]
            if v is not None and re.fullmatch(r"\s*[+-]?\d+\s*", v):
                n = int(v)
                return n if -2 ** 63 <= n < 2 ** 63 else None
            return None
    return None


@pytest.mark.parametrize("which", ["small", "odd"])
def test_decode_and_keys_match_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    want = plain_decode(folder)
    got = changes.decode_changes(spark, folder).select(
        "lsn", "pos", "reject", "kind", "relation", "columns", "old_columns").collect()
    g = Counter(repr(norm(tuple(r))) for r in got)
    w = Counter(repr(norm(r)) for r in want)
    assert g == w, f"{sum((g - w).values())} extra {list(g - w)[:2]}; {sum((w - g).values())} missing {list(w - g)[:2]}"
    keyed = Counter((lsn, pos, kind, rel, mid) for lsn, pos, rej, kind, rel, cols, old in want if not rej
                    for mid in [_metric_id(cols) if _metric_id(cols) is not None else _metric_id(old)]
                    if mid is not None)
    got = Counter(tuple(r) for r in changes.key_changes(spark, folder).select(
        "lsn", "pos", "kind", "relation", "metric_id").collect())
    assert got == keyed
