"""Diff events made up for the test: deduplication, highest-version merge
and debounce boundaries."""

from __future__ import annotations

import datetime as dt
import json

from tagloom.operators import changes as CH
from tagloom.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _events(spark, rows):
    data = []
    for i, (path, version, changes, secs, *rest) in enumerate(rows):
        event_id = rest[0] if rest else f"{path}:{version}"
        data.append((event_id, path, version, "user", [(k, json.dumps(v)) for k, v in changes],
                     T0, T0 + dt.timedelta(seconds=secs), 100 + i, 0))
    return spark.createDataFrame(data, SCHEMAS["diff_events"])


def test_highest_version_wins_each_key(spark):
    ev = _events(spark, [("T1", 5, [("displayHigh", 1800)], 0), ("T2", 1, [("description", "x")], 1),
                         ("T1", 6, [("displayLow", 30), ("engUnit", "C")], 2),
                         ("T3", 7, [("displayHigh", 2000)], 3), ("T3", 6, [("displayHigh", 1950), ("comment", "c")], 4)])
    acc = {r.uns_path: r for r in CH.accumulate_diffs(CH.dedupe_events(ev)).collect()}
    assert acc["T1"].versions == [5, 6] and acc["T1"].previous_version == 5
    assert [c.key for c in acc["T1"].changes] == ["displayHigh", "displayLow", "engUnit"]
    assert acc["T2"].previous_version is None
    assert acc["T3"].versions == [6, 7]
    assert dict((c.key, c.json) for c in acc["T3"].changes) == {"displayHigh": "2000", "comment": '"c"'}


def test_duplicate_event_applies_once(spark):
    ev = _events(spark, [("T", 1, [("a", 1)], 0, "e1"), ("T", 1, [("a", 2)], 30, "e1")])
    rows = CH.dedupe_events(ev).collect()
    assert len(rows) == 1 and rows[0].changes[0].json == "1"


def test_debounce_last_arrival_wins_and_gap_boundary(spark):
    ev = _events(spark, [("P", 1, [("displayHigh", 1800)], 0), ("P", 2, [("displayHigh", 1750), ("displayLow", 10)], 60)])
    [b] = CH.debounce(CH.dedupe_events(ev), gap=120).collect()
    assert b.version == 2 and dict((c.key, c.json) for c in b.changes) == {"displayHigh": "1750", "displayLow": "10"}
    ev = _events(spark, [("Q", 1, [], 0), ("Q", 2, [], 180), ("Q", 3, [], 359)])
    bursts = sorted((r.first_seen, len(r.event_ids)) for r in CH.debounce(CH.dedupe_events(ev), gap=180).collect())
    assert [n for _, n in bursts] == [1, 2]


def test_late_duplicate_does_not_extend_burst(spark):
    ev = _events(spark, [("Q", 1, [], 0), ("Q", 2, [], 180), ("Q", 3, [], 359), ("Q", 2, [], 400, "Q:2")])
    bursts = CH.debounce(CH.dedupe_events(ev), gap=180).collect()
    assert sorted(len(b.event_ids) for b in bursts) == [1, 2]
    assert max(b.last_update for b in bursts) == (T0 + dt.timedelta(seconds=359)).replace(tzinfo=None)


def test_bursts_do_not_depend_on_the_bucket_size(spark, small):
    from tagloom.sources.tables import read_table
    ev = CH.dedupe_events(read_table(spark, small, "diff_events"))
    one = CH.with_bursts(ev, 180, bucket_seconds=10 ** 9).select("event_id", "first_seen")
    for size in (60, 600):
        many = CH.with_bursts(ev, 180, bucket_seconds=size).select("event_id", "first_seen")
        assert many.exceptAll(one).count() == 0 and one.exceptAll(many).count() == 0


def test_bursts_continue_across_empty_buckets(spark):
    ev = _events(spark, [("R", i, [], s) for i, s in enumerate((0, 179, 358, 537, 900, 901))])
    got = sorted((r.first_seen, len(r.event_ids)) for r in CH.debounce(ev, gap=180).collect())
    assert [n for _, n in got] == [4, 2]
    got = CH.with_bursts(ev, 180, bucket_seconds=60).groupBy("first_seen").count().collect()
    assert sorted(r["count"] for r in got) == [2, 4]
