"""Alias registry snapshots: importing an export gives back the registry,
and every registry row sits in exactly one scope document."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from tagloom.jobs import messages, pipelines

from .compare import norm


@pytest.mark.parametrize("which", ["small", "odd"])
def test_import_of_export_is_the_registry(spark, request, which):
    folder = request.getfixturevalue(which)
    registry = messages.build_alias_registry(spark, folder).drop("msg_id")
    cols = registry.columns
    want = Counter(repr(norm(tuple(r))) for r in registry.collect())
    got = Counter(repr(norm(tuple(r))) for r in pipelines.import_aliases(spark, folder).select(*cols).collect())
    assert got == want
    docs = {r.scope: json.loads(r.doc) for r in pipelines.export_aliases(spark, folder).collect()}
    placed = Counter()
    for scope, doc in docs.items():
        group, edge, device = scope.split("|")
        for alias, entry in doc.items():
            placed[(group, edge, device or None, int(alias), entry["name"], entry["datatype"])] += 1
            assert isinstance(entry["props"], dict)
    assert placed == Counter((r.group_id, r.edge, r.device, int(r.alias), r.name, r.datatype)
                             for r in registry.collect())
