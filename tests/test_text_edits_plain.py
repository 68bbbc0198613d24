"""Text edits (key=value) against a plain-Python reading of the typing rule,
on the small scale and on the copy with odd rows."""

from __future__ import annotations

import math
import os
import re

import pyarrow.parquet as pq
import pytest

from tagloom.jobs import edits

INT = re.compile(r"\s*[+-]?\d+\s*")
FLOAT = re.compile(r"\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?|nan)\s*", re.IGNORECASE)


def plain_edit(row):
    pair = row["pair"]
    if "=" not in pair or not pair.split("=", 1)[0].strip():
        return True, None, None, None, None, None, None
    key, value = pair.split("=", 1)
    if INT.fullmatch(value):
        n = int(value)
        if -2 ** 31 <= n < 2 ** 31:
            return False, key.strip(), "int", n, None, None, None
        if -2 ** 63 <= n < 2 ** 63:
            return False, key.strip(), "long", n, None, None, None
        return True, None, None, None, None, None, None
    if FLOAT.fullmatch(value):
        return False, key.strip(), "double", None, float(value), None, None
    if value.lower() in ("true", "false"):
        return False, key.strip(), "boolean", None, None, value.lower() == "true", None
    return False, key.strip(), "string", None, None, None, value


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.mark.parametrize("which", ["small", "odd"])
def test_text_edits_match_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = pq.read_table(os.path.join(folder, "property_edits.parquet")).to_pylist()
    got = {r.edit_id: r for r in edits.type_text_properties(spark, folder).collect()}
    assert set(got) == {r["edit_id"] for r in rows}
    for row in rows:
        want = plain_edit(row)
        g = got[row["edit_id"]]
        have = (g.reject, g.key, g.type, g.value_long, g.value_double, g.value_bool, g.value_string)
        if "{timestamp}" in row["pair"]:
            # The time text of a filled placeholder is free; only its presence is checked.
            assert have[:3] == want[:3] and "{timestamp}" not in (g.value_string or ""), row
            continue
        assert all(_same(a, b) for a, b in zip(have, want)), (row, have, want)
