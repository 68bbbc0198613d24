"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("spb_messages", "birth_json", "devices", "metrics", "metric_properties", "metric_versions",
          "metric_path_lineage", "change_log", "diff_events", "diff_payloads", "send_outcomes", "property_edits")


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def norm(v):
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def same_rows(df, folder: str, sql: str):
    """(equal, message): the Spark DataFrame and the SQL give the same multiset of rows."""
    cols, want_rows = duck(folder, sql)
    got_rows = [tuple(r) for r in df.select(*cols).collect()]
    got = Counter(repr(norm(r)) for r in got_rows)
    want = Counter(repr(norm(r)) for r in want_rows)
    if got == want:
        return True, ""
    extra, missing = got - want, want - got
    return False, (f"{sum(extra.values())} extra, {sum(missing.values())} missing; "
                   f"extra {list(extra)[:2]} missing {list(missing)[:2]}")
