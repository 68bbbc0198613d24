"""Sparkplug B payload codec used inside Spark tasks.

The message layout is built here from its field numbers with the protobuf
descriptor API.  Decoding happens per partition in ``mapInArrow``; only this
module touches bytes, everything downstream is DataFrame work.
"""

from __future__ import annotations

import json
import zlib
from decimal import Decimal
from functools import lru_cache

import pyarrow as pa
from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

FDP = descriptor_pb2.FieldDescriptorProto
_T = {
    "uint32": FDP.TYPE_UINT32, "uint64": FDP.TYPE_UINT64, "float": FDP.TYPE_FLOAT,
    "double": FDP.TYPE_DOUBLE, "bool": FDP.TYPE_BOOL, "string": FDP.TYPE_STRING,
    "bytes": FDP.TYPE_BYTES,
}

# Six consecutive oneof scalar fields shared by several messages.
_SCALARS = [("int_value", "uint32"), ("long_value", "uint64"), ("float_value", "float"),
            ("double_value", "double"), ("boolean_value", "bool"), ("string_value", "string")]

# Message layouts: (field name, number, type or message name, repeated, oneof).
_LAYOUT = {
    "Payload": [("timestamp", 1, "uint64", False, None), ("metrics", 2, ".spb.Metric", True, None),
                ("seq", 3, "uint64", False, None), ("uuid", 4, "string", False, None),
                ("body", 5, "bytes", False, None)],
    "Metric": [("name", 1, "string", False, None), ("alias", 2, "uint64", False, None),
               ("timestamp", 3, "uint64", False, None), ("datatype", 4, "uint32", False, None),
               ("is_historical", 5, "bool", False, None), ("is_transient", 6, "bool", False, None),
               ("is_null", 7, "bool", False, None), ("metadata", 8, ".spb.MetaData", False, None),
               ("properties", 9, ".spb.PropertySet", False, None)]
    + [(n, 10 + i, t, False, "value") for i, (n, t) in enumerate(_SCALARS)]
    + [("bytes_value", 16, "bytes", False, "value"), ("dataset_value", 17, ".spb.DataSet", False, "value"),
       ("template_value", 18, ".spb.Template", False, "value"),
       ("extension_value", 19, ".spb.Extension", False, "value")],
    "PropertySet": [("keys", 1, "string", True, None), ("values", 2, ".spb.PropertyValue", True, None)],
    "PropertyValue": [("type", 1, "uint32", False, None), ("is_null", 2, "bool", False, None)]
    + [(n, 3 + i, t, False, "value") for i, (n, t) in enumerate(_SCALARS)]
    + [("propertyset_value", 9, ".spb.PropertySet", False, "value"),
       ("propertysets_value", 10, ".spb.PropertySetList", False, "value"),
       ("extension_value", 11, ".spb.Extension", False, "value")],
    "PropertySetList": [("propertyset", 1, ".spb.PropertySet", True, None)],
    "DataSet": [("num_of_columns", 1, "uint64", False, None), ("columns", 2, "string", True, None),
                ("types", 3, "uint32", True, None), ("rows", 4, ".spb.Row", True, None)],
    "Row": [("elements", 1, ".spb.DataSetValue", True, None)],
    "DataSetValue": [(n, 1 + i, t, False, "value") for i, (n, t) in enumerate(_SCALARS)]
    + [("extension_value", 7, ".spb.Extension", False, "value")],
    "MetaData": [("is_multi_part", 1, "bool", False, None), ("content_type", 2, "string", False, None),
                 ("size", 3, "uint64", False, None), ("seq", 4, "uint64", False, None),
                 ("file_name", 5, "string", False, None), ("file_type", 6, "string", False, None),
                 ("md5", 7, "string", False, None), ("description", 8, "string", False, None)],
    "Template": [("version", 1, "string", False, None), ("metrics", 2, ".spb.Metric", True, None),
                 ("parameters", 3, ".spb.Parameter", True, None), ("template_ref", 4, "string", False, None),
                 ("is_definition", 5, "bool", False, None)],
    "Parameter": [("name", 1, "string", False, None), ("type", 2, "uint32", False, None)]
    + [(n, 3 + i, t, False, "value") for i, (n, t) in enumerate(_SCALARS)]
    + [("extension_value", 9, ".spb.Extension", False, "value")],
    "Extension": [],
}


@lru_cache(maxsize=1)
def message_classes() -> dict:
    fdp = descriptor_pb2.FileDescriptorProto(name="tagloom_spb.proto", package="spb", syntax="proto2")
    for msg_name, fields in _LAYOUT.items():
        m = fdp.message_type.add(name=msg_name)
        oneofs: dict[str, int] = {}
        for name, number, typ, repeated, oneof in fields:
            f = m.field.add(name=name, number=number)
            f.label = FDP.LABEL_REPEATED if repeated else FDP.LABEL_OPTIONAL
            if typ.startswith("."):
                f.type = FDP.TYPE_MESSAGE
                f.type_name = typ
            else:
                f.type = _T[typ]
            if oneof is not None:
                if oneof not in oneofs:
                    oneofs[oneof] = len(m.oneof_decl)
                    m.oneof_decl.add(name=oneof)
                f.oneof_index = oneofs[oneof]
        if msg_name == "Extension":
            m.extension_range.add(start=1, end=536870912)
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fdp)
    return {n: message_factory.GetMessageClass(pool.FindMessageTypeByName(f"spb.{n}")) for n in _LAYOUT}


# ---------------------------------------------------------------- arrow types
DEC = pa.decimal128(20, 0)
CELL_T = pa.struct([("kind", pa.string()), ("long", DEC), ("double", pa.float64()),
                    ("bool", pa.bool_()), ("string", pa.string())])
PROP_T = pa.struct([("kind", pa.string()), ("long", DEC), ("double", pa.float64()),
                    ("bool", pa.bool_()), ("string", pa.string()), ("json", pa.string())])
METRIC_T = pa.struct([
    ("pos", pa.int32()), ("name", pa.string()), ("alias", DEC), ("ts_ms", DEC), ("datatype", pa.int64()),
    ("is_null", pa.bool_()), ("value_kind", pa.string()), ("value_long", DEC), ("value_double", pa.float64()),
    ("value_bool", pa.bool_()), ("value_string", pa.string()), ("value_bytes", pa.binary()),
    ("value_text", pa.string()),
    ("dataset", pa.struct([("columns", pa.list_(pa.string())), ("rows", pa.list_(pa.list_(CELL_T)))])),
    ("prop_keys", pa.list_(pa.string())), ("prop_values", pa.list_(PROP_T)),
])
DECODED_T = pa.schema([
    ("msg_id", pa.int64()), ("chunk", pa.int32()), ("ok", pa.bool_()), ("compressed", pa.bool_()),
    ("payload_ts", DEC), ("seq", DEC), ("uuid", pa.string()), ("metric_count", pa.int32()),
    ("reject_reason", pa.string()), ("metrics", pa.list_(METRIC_T)),
])

# The same layout as a Spark DDL string, for mapInArrow.
CELL_DDL = "struct<kind:string,long:decimal(20,0),double:double,bool:boolean,string:string>"
PROP_DDL = "struct<kind:string,long:decimal(20,0),double:double,bool:boolean,string:string,json:string>"
METRIC_DDL = (
    "struct<pos:int,name:string,alias:decimal(20,0),ts_ms:decimal(20,0),datatype:bigint,is_null:boolean,"
    "value_kind:string,value_long:decimal(20,0),value_double:double,value_bool:boolean,value_string:string,"
    "value_bytes:binary,value_text:string,"
    f"dataset:struct<columns:array<string>,rows:array<array<{CELL_DDL}>>>,"
    f"prop_keys:array<string>,prop_values:array<{PROP_DDL}>>"
)
DECODED_DDL = (
    "msg_id bigint, chunk int, ok boolean, compressed boolean, payload_ts decimal(20,0), seq decimal(20,0), "
    f"uuid string, metric_count int, reject_reason string, metrics array<{METRIC_DDL}>"
)

_KIND = {"int_value": "int", "long_value": "long", "float_value": "float", "double_value": "double",
         "boolean_value": "boolean", "string_value": "string", "bytes_value": "bytes",
         "dataset_value": "dataset", "template_value": "template", "extension_value": "extension",
         "propertyset_value": "set", "propertysets_value": "sets"}


def _s(v):
    """Text of a string field; proto2 hands back bytes when they are not UTF-8."""
    if isinstance(v, bytes):
        return v.decode("utf-8", "replace")
    return v


def _scalar_cols(kind: str | None, v) -> tuple:
    """(long, double, bool, string) for a scalar of the given kind."""
    if kind in ("int", "long"):
        return Decimal(v), None, None, None
    if kind in ("float", "double"):
        return None, float(v), None, None
    if kind == "boolean":
        return None, None, bool(v), None
    if kind == "string":
        return None, None, None, _s(v)
    return None, None, None, None


def _props_json(pset) -> dict:
    """A nested property set as a plain object: zip to the shorter list, last key wins."""
    out: dict = {}
    for key, value in zip(pset.keys, pset.values):
        out[_s(key)] = _prop_plain(value)
    return out


def _prop_plain(value):
    field = value.WhichOneof("value")
    if field is None or field == "extension_value":
        return None
    if field == "propertyset_value":
        return _props_json(value.propertyset_value)
    if field == "propertysets_value":
        return [_props_json(s) for s in value.propertysets_value.propertyset]
    return _s(getattr(value, field))


def _prop_value(value) -> dict:
    field = value.WhichOneof("value")
    kind = _KIND.get(field) if field else None
    row = {"kind": kind, "long": None, "double": None, "bool": None, "string": None, "json": None}
    if kind in ("set", "sets"):
        row["json"] = json.dumps(_prop_plain(value), ensure_ascii=False, separators=(",", ":"))
    elif kind not in (None, "extension"):
        row["long"], row["double"], row["bool"], row["string"] = _scalar_cols(kind, getattr(value, field))
    return row


def _py_text(kind, v):
    """Python ``str()`` of a scalar value, as the dimension rules need."""
    if kind in ("int", "long", "float", "double", "boolean", "string"):
        return str(_s(v))
    return None


def _metric_row(pos: int, m) -> dict:
    field = m.WhichOneof("value")
    kind = _KIND.get(field) if field else None
    row = {
        "pos": pos,
        "name": _s(m.name) if m.HasField("name") else None,
        "alias": Decimal(m.alias) if m.HasField("alias") else None,
        "ts_ms": Decimal(m.timestamp),
        "datatype": m.datatype if m.HasField("datatype") else None,
        "is_null": m.is_null,
        "value_kind": kind,
        "value_long": None, "value_double": None, "value_bool": None, "value_string": None,
        "value_bytes": None, "value_text": None, "dataset": None,
        "prop_keys": None, "prop_values": None,
    }
    if kind is not None:
        v = getattr(m, field)
        if kind == "bytes":
            row["value_bytes"] = bytes(v)
        elif kind == "dataset":
            rows = []
            for r in v.rows:
                cells = []
                for e in r.elements:
                    ef = e.WhichOneof("value")
                    ek = _KIND.get(ef) if ef else None
                    if ek is None or ek == "extension":
                        cells.append({"kind": ek, "long": None, "double": None, "bool": None, "string": None})
                    else:
                        lo, do, bo, st = _scalar_cols(ek, getattr(e, ef))
                        cells.append({"kind": ek, "long": lo, "double": do, "bool": bo, "string": st})
                rows.append(cells)
            row["dataset"] = {"columns": [_s(c) for c in v.columns], "rows": rows}
        elif kind not in ("template", "extension"):
            row["value_long"], row["value_double"], row["value_bool"], row["value_string"] = _scalar_cols(kind, v)
            row["value_text"] = _py_text(kind, v)
    if m.HasField("properties"):
        row["prop_keys"] = [_s(k) for k in m.properties.keys]
        row["prop_values"] = [_prop_value(pv) for pv in m.properties.values]
    return row


def _is_envelope(p) -> bool:
    if len(p.body) == 0:
        return False
    if p.uuid == "SPBV1.0_COMPRESSED":
        return True
    for m in p.metrics:
        if m.name == "algorithm" and not m.is_null and m.WhichOneof("value") == "string_value":
            return m.string_value == "GZIP"
    return False


def gunzip(body: bytes) -> bytes:
    """All gzip members at the start of ``body``; bytes after the last one are ignored."""
    out, rest = [], body
    while not out or rest.startswith(b"\x1f\x8b"):
        member = zlib.decompressobj(wbits=31)
        out.append(member.decompress(rest))
        if not member.eof:
            raise EOFError("the body ends within a gzip member")
        rest = member.unused_data
    return b"".join(out)


def decode_payload(blob: bytes):
    """(payload, compressed, reject_reason) for one message's bytes."""
    Payload = message_classes()["Payload"]
    outer = Payload()
    try:
        outer.ParseFromString(blob)
    except Exception:
        return None, None, "parse_error"
    if not _is_envelope(outer):
        return outer, False, None
    try:
        raw = gunzip(outer.body)
    except (EOFError, zlib.error):
        return None, None, "gunzip_error"
    inner = Payload()
    try:
        inner.ParseFromString(raw)
    except Exception:
        return None, None, "inner_parse_error"
    return inner, True, None


def decode_rows(msg_id: int, blob: bytes, chunk_size: int):
    """Output rows for one message: one per chunk of at most ``chunk_size`` metrics."""
    p, compressed, reason = decode_payload(blob)
    if p is None:
        yield {"msg_id": msg_id, "chunk": 0, "ok": False, "compressed": None, "payload_ts": None, "seq": None,
               "uuid": None, "metric_count": None, "reject_reason": reason, "metrics": None}
        return
    n = len(p.metrics)
    head = {
        "msg_id": msg_id, "ok": True, "compressed": compressed,
        "payload_ts": Decimal(p.timestamp) if p.HasField("timestamp") else None,
        "seq": Decimal(p.seq) if p.HasField("seq") else None,
        "uuid": _s(p.uuid) if p.HasField("uuid") else None,
        "metric_count": n, "reject_reason": None,
    }
    chunks = max(1, (n + chunk_size - 1) // chunk_size)
    for c in range(chunks):
        lo, hi = c * chunk_size, min(n, (c + 1) * chunk_size)
        yield dict(head, chunk=c, metrics=[_metric_row(i, p.metrics[i]) for i in range(lo, hi)])


def decode_batches(batches, chunk_size: int = 10000, keep: tuple = (), schema: pa.Schema = DECODED_T):
    """mapInArrow body: (msg_id, payload, *keep) batches to decoded chunk rows;
    the ``keep`` columns are copied onto every chunk row of their message.  Rows
    leave as soon as they hold ``chunk_size`` metrics, so even the largest birth
    is never a list of Python objects as a whole."""
    for batch in batches:
        ids = batch.column("msg_id").to_pylist()
        blobs = batch.column("payload").to_pylist()
        extra = [batch.column(k).to_pylist() for k in keep]
        rows, held = [], 0
        for j, (msg_id, blob) in enumerate(zip(ids, blobs)):
            for row in decode_rows(msg_id, blob or b"", chunk_size):
                for k, col in zip(keep, extra):
                    row[k] = col[j]
                rows.append(row)
                held += len(row["metrics"] or ()) + 1
                if held >= chunk_size:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


# ---------------------------------------------------------------- encoding
def encode_payload(timestamp=None, seq=None, uuid=None, body=None, metrics=()) -> bytes:
    """Encode a payload from plain values; used to build inputs in tests."""
    cls = message_classes()
    p = cls["Payload"]()
    if timestamp is not None:
        p.timestamp = timestamp
    if seq is not None:
        p.seq = seq
    if uuid is not None:
        p.uuid = uuid
    if body is not None:
        p.body = body
    for spec in metrics:
        m = p.metrics.add()
        _fill_metric(m, spec)
    return p.SerializeToString()


def _fill_metric(m, spec: dict) -> None:
    for key in ("name", "alias", "timestamp", "datatype", "is_null"):
        if spec.get(key) is not None:
            setattr(m, key, spec[key])
    for key in ("int_value", "long_value", "float_value", "double_value", "boolean_value", "string_value",
                "bytes_value"):
        if key in spec:
            setattr(m, key, spec[key])
    if "dataset" in spec:
        ds = spec["dataset"]
        m.dataset_value.columns.extend(ds["columns"])
        m.dataset_value.num_of_columns = len(ds["columns"])
        for r in ds["rows"]:
            row = m.dataset_value.rows.add()
            for cell in r:
                e = row.elements.add()
                if cell is not None:
                    setattr(e, cell[0], cell[1])
    if "properties" in spec:
        _fill_props(m.properties, spec["properties"])


def _fill_props(pset, items) -> None:
    for key, value in items:
        pset.keys.append(key)
        pv = pset.values.add()
        if value is None:
            pv.is_null = True
        elif isinstance(value, bool):
            pv.boolean_value = value
        elif isinstance(value, int):
            if 0 <= value < 2 ** 32:
                pv.int_value = value
            else:
                pv.long_value = value
        elif isinstance(value, float):
            pv.double_value = value
        elif isinstance(value, str):
            pv.string_value = value
        elif isinstance(value, dict):
            _fill_props(pv.propertyset_value, list(value.items()))
        elif isinstance(value, list):
            for item in value:
                _fill_props(pv.propertysets_value.propertyset.add(), list(item.items()))
