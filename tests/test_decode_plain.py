"""Payload decoding and its projections (metrics, properties, data set
cells, alias registry) against a plain-Python pass that unwraps envelopes
itself, on the small scale and on the copy with odd rows."""

from __future__ import annotations

import gzip
import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tagloom.functions.sparkplug import message_classes
from tagloom.jobs import messages

from .compare import norm
from .test_aliases_plain import _topic

KIND = {"int_value": "int", "long_value": "long", "float_value": "float", "double_value": "double",
        "boolean_value": "boolean", "string_value": "string", "bytes_value": "bytes", "dataset_value": "dataset",
        "template_value": "template", "extension_value": "extension", "propertyset_value": "set",
        "propertysets_value": "sets"}


def _decode(blob):
    Payload = message_classes()["Payload"]
    p = Payload()
    try:
        p.ParseFromString(blob)
    except Exception:
        return None, None
    algo = next((m for m in p.metrics if m.name == "algorithm" and m.WhichOneof("value") == "string_value"
                 and not m.is_null), None)
    if not p.body or not (p.uuid == "SPBV1.0_COMPRESSED" or (algo is not None and algo.string_value == "GZIP")):
        return p, False
    inner = Payload()
    try:
        inner.ParseFromString(gzip.decompress(p.body))
    except Exception:
        return None, None
    return inner, True


def _text(v):
    """String fields that are not valid UTF-8 arrive as bytes; they are read
    with replacement characters."""
    return v.decode("utf-8", "replace") if isinstance(v, bytes) else v


def _scalar(kind, v):
    return (int(v) if kind in ("int", "long") else None, float(v) if kind in ("float", "double") else None,
            v if kind == "boolean" else None, _text(v) if kind == "string" else None)


def _plain_props(pset):
    out = {}
    for k, v in zip(pset.keys, pset.values):
        f = v.WhichOneof("value")
        if f == "propertyset_value":
            out[k] = _plain_props(v.propertyset_value)
        elif f == "propertysets_value":
            out[k] = [_plain_props(s) for s in v.propertysets_value.propertyset]
        elif f is None or f == "extension_value":
            out[k] = None
        else:
            out[k] = getattr(v, f)
    return out


def plain(folder):
    rows = pq.read_table(os.path.join(folder, "spb_messages.parquet")).to_pylist()
    heads, metrics, props, cells, defs = {}, [], [], [], {}
    for msg in sorted(rows, key=lambda r: r["msg_id"]):
        p, compressed = _decode(msg["payload"] or b"")
        mid = msg["msg_id"]
        if p is None:
            heads[mid] = (False, None, None, None, None, None)
            continue
        heads[mid] = (True, compressed, p.timestamp if p.HasField("timestamp") else None,
                      p.seq if p.HasField("seq") else None, p.uuid if p.HasField("uuid") else None, len(p.metrics))
        parts = _topic(msg["topic"])
        for pos, m in enumerate(p.metrics):
            f = m.WhichOneof("value")
            kind = KIND.get(f) if f else None
            lng, dbl, b, s = _scalar(kind, getattr(m, f)) if kind in ("int", "long", "float", "double", "boolean",
                                                                      "string") else (None,) * 4
            metrics.append((mid, pos, _text(m.name) if m.HasField("name") else None, m.alias if m.HasField("alias") else None,
                            m.datatype if m.HasField("datatype") else None, m.timestamp, kind, lng, dbl, b, s,
                            bytes(m.bytes_value) if kind == "bytes" else None))
            last = {}
            for k, v in zip(m.properties.keys, m.properties.values):
                last[k] = v
            for k, v in last.items():
                vf = v.WhichOneof("value")
                vk = KIND.get(vf) if vf else None
                nested = None
                if vk == "set":
                    nested = _plain_props(v.propertyset_value)
                elif vk == "sets":
                    nested = [_plain_props(x) for x in v.propertysets_value.propertyset]
                sc = _scalar(vk, getattr(v, vf)) if vk in ("int", "long", "float", "double", "boolean",
                                                          "string") else (None,) * 4
                props.append((mid, pos, k, vk, *sc, nested))
            if kind == "dataset":
                cols = list(m.dataset_value.columns)
                for ri, r in enumerate(m.dataset_value.rows):
                    for ci, e in enumerate(r.elements):
                        ef = e.WhichOneof("value")
                        ek = KIND.get(ef) if ef else None
                        sc = _scalar(ek, getattr(e, ef)) if ek in ("int", "long", "float", "double", "boolean",
                                                                   "string") else (None,) * 4
                        cells.append((mid, pos, ri, ci, cols[ci] if ci < len(cols) else None, *sc))
            if parts and parts[1] in ("NBIRTH", "DBIRTH") and m.name and m.alias > 0:
                g, t, e, d = parts
                scope = d if t == "DBIRTH" and d is not None else None
                defs[(g, e, scope, m.alias)] = (m.name, m.datatype if m.HasField("datatype") else None, mid)
    return heads, metrics, props, cells, defs


def _multiset(rows):
    return Counter(repr(norm(tuple(r))) for r in rows)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_decoding_and_projections(spark, request, which):
    folder = request.getfixturevalue(which)
    heads, metrics, props, cells, defs = plain(folder)
    got = {r.msg_id: (r.ok, r.compressed, r.payload_ts, r.seq, r.uuid, r.metric_count)
           for r in messages.decode_payloads(spark, folder).collect()}
    assert {k: repr(norm(v)) for k, v in got.items()} == {k: repr(norm(v)) for k, v in heads.items()}
    assert _multiset(messages.project_metrics(spark, folder).collect()) == _multiset(metrics)
    got = [(r.msg_id, r.pos, r.key, r.value_kind, r.value_long, r.value_double, r.value_bool, r.value_string,
            json.loads(r.value_json) if r.value_json is not None else None)
           for r in messages.explode_properties(spark, folder).collect()]
    assert _multiset(got) == _multiset(props)
    assert _multiset(messages.explode_datasets(spark, folder).collect()) == _multiset(cells)
    got = _multiset(messages.build_alias_registry(spark, folder).collect())
    assert got == _multiset((g, e, d, a, *v) for (g, e, d, a), v in defs.items())
