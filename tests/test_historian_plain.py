"""Deliveries, backfills and the version log against plain-Python readings of their
rules, on the small scale and on the copy with odd rows."""

from __future__ import annotations

import json
import math
import os
import struct
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tagloom.jobs import historian, reports

from .test_tag_ids_plain import plain_tag

WEEK = 604_800


def rows(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def single(x):
    return struct.unpack("f", struct.pack("f", x))[0]


class Deliveries:
    """Requests with their attempts, entries and fate."""

    def __init__(self, folder):
        self.bodies = {r["request_id"]: r for r in rows(folder, "request_bodies")}
        self.diffs = {(r["request_id"], r["diff_id"]): r for r in rows(folder, "request_diffs")}.values()
        self.attempts = defaultdict(dict)
        for a in rows(folder, "request_attempts"):
            self.attempts[a["request_id"]][a["attempt"]] = a
        self.now = max(a["finished_at"] for t in self.attempts.values() for a in t.values())

    def successes(self, request):
        return [a["finished_at"] for a in self.attempts[request].values() if 200 <= (a["http_status"] or 0) < 300]

    def death(self, request):
        """The last attempt of a request that is given up."""
        tries = self.attempts.get(request)
        if not tries or self.successes(request):
            return None
        last = tries[max(tries)]
        again = ((last["http_status"] or 0) in (401, 403, 429, *range(500, 600))
                 or last["error_kind"] in ("transport", "unknown") or "sessionToken" in (last["message"] or "")
                 or "BadSessionToken" in (last["message"] or ""))
        return last if not again or last["attempt"] >= 7 else None

    def entries(self, request):
        for tag, listed in json.loads(self.bodies[request]["body"])["properties"].items():
            for i, (key, _, value, _) in enumerate(listed):
                yield tag, key, i, value

    def held(self):
        """Tag to key to value after all deliveries."""
        held = {}
        done = sorted((min(self.successes(r)), r) for r in self.bodies if self.successes(r))
        for _, request in done:
            for tag in json.loads(self.bodies[request]["body"])["properties"]:
                held.setdefault(tag, {})
            for tag, key, _, value in self.entries(request):
                held[tag][key] = value
        return held


def sent(value):
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, float) and not math.isfinite(value):
        return "NaN" if math.isnan(value) else "Infinity" if value > 0 else "-Infinity"
    return "" if value is None else value


def catalog(folder):
    """Metric id to (tag, {key: (type, value)})."""
    found = {m["metric_id"]: (plain_tag(m["uns_path"])[0], {}) for m in rows(folder, "metrics") if plain_tag(m["uns_path"])}
    for p in rows(folder, "metric_properties"):
        if p["metric_id"] in found:
            column = {"boolean": "value_bool"}.get(p["type"], "value_" + p["type"])
            found[p["metric_id"]][1][p["key"]] = (p["type"], sent(p[column]))
    return found


def equal(kind, stored, held):
    if isinstance(stored, str) or isinstance(held, str):
        return stored == held and type(stored) is type(held)
    return single(stored) == single(held) if kind == "float" else stored == held


def test_parity(spark, folder):
    held, stored, want = Deliveries(folder).held(), catalog(folder), set()
    for metric, (tag, own) in stored.items():
        there = held.get(tag)
        keys = sorted(k for k in {*own, *(there or {})}
                      if there is None or k not in own or k not in there or not equal(*own[k], there[k]))
        if there is None or keys:
            want.add((tag, metric, "missing" if there is None else "stale", tuple(keys)))
    tags = {tag for tag, _ in stored.values()}
    want |= {(tag, None, "extra", tuple(sorted(there))) for tag, there in held.items() if tag not in tags}
    got = historian.catalog_parity(spark, folder).collect()
    assert {(r.tag_id, r.metric_id, r.status, tuple(r["keys"])) for r in got} == want and len(got) == len(want)


def bodies_hold(spark, sizes, given, max_tags, max_bytes):
    """Whether the tags of each body stay together and within its limits."""
    numbers, tags = {}, defaultdict(set)
    for tag, number in given:
        assert numbers.setdefault(tag, number) == number
        tags[number].add(tag)
    for number, members in tags.items():
        size = sum(sizes[t] for t in members)
        assert (size > max_bytes) if number is None else (len(members) <= max_tags and size <= max_bytes)
    full = [len(m) for n, m in tags.items() if n is not None]
    return sum(full) / max(len(full), 1)


def test_backfill(spark, folder):
    want = {(m, k): (tag, v) for m, (tag, own) in catalog(folder).items() for k, (_, v) in own.items() if k.strip()}
    got = historian.backfill_catalog(spark, folder, max_tags=7).collect()
    assert len(got) == len(want)
    for r in got:
        tag, value = want[r.metric_id, r.key]
        found = json.loads(r.value_json)
        assert r.tag_id == tag and equal("float" if isinstance(value, float) else "", value, found), (found, value)
    sizes = defaultdict(int)
    for r in got:
        sizes[r.tag_id] += len(r.value_json.encode())
    tags = len({r.tag_id for r in got})
    assert bodies_hold(spark, sizes, [(r.tag_id, r.request_no) for r in got], 7, 1_000_000) >= min(tags, 7) / 2
    small = historian.backfill_catalog(spark, folder, max_bytes=400).collect()
    assert {r.request_no is None for r in small} == {True, False}


def test_dead_letters(spark, folder):
    d = Deliveries(folder)
    letters, delivered = defaultdict(list), defaultdict(list)
    for r in d.diffs:
        delivered[r["diff_id"]] += d.successes(r["request_id"])
        last = d.death(r["request_id"])
        if last:
            letters[r["diff_id"]].append((last["finished_at"], r["request_id"], r["tag_id"], last))
    want, pending = {}, defaultdict(int)
    for diff, found in letters.items():
        found = sorted((x for x in found if not any(at > x[0] for at in delivered[diff])), key=lambda x: x[:2])
        if found:
            at, request, tag, last = found[0]
            age, lane = (d.now - at).total_seconds(), d.bodies[request]["lane"]
            pending[lane] += age < WEEK
            want[diff] = (lane, request, tag, at.replace(tzinfo=None), last["http_status"], last["error_kind"], len(found),
                          age, age >= WEEK)
    got = historian.dead_letter_backlog(spark, folder).collect()
    assert {r.diff_id: tuple(r)[1:10] for r in got} == want and len(got) == len(want)
    assert all(r.lane_pending == pending[r.lane] for r in got)


def test_replayed_dead_letters(spark, folder):
    d = Deliveries(folder)
    queued = {}
    for r in d.diffs:
        at = (r["request_id"], r["tag_id"])
        queued[at] = max(queued.get(at, r["queued_at"]), r["queued_at"])
    newest = {}
    for request, body in d.bodies.items():
        for tag, key, i, value in d.entries(request):
            order = (queued.get((request, tag), body["created_at"]), d.death(request) is None, request, i)
            newest[tag, key] = max(newest.get((tag, key), (order, value)), (order, value), key=lambda x: x[0])
    want = {at: (value, order[2]) for at, (order, value) in newest.items()
            if d.death(order[2]) and (d.now - d.death(order[2])["finished_at"]).total_seconds() < WEEK}
    got = historian.replay_dead_letters(spark, folder).collect()
    assert {(r.tag_id, r.key): (json.loads(r.value_json), r.request_id) for r in got} == want
    assert all(r.replay_no is not None for r in got)


def test_latency(spark, folder):
    d = Deliveries(folder)
    queued, delivered = {}, {}
    for r in d.diffs:
        k = r["diff_id"]
        queued[k] = min(queued.get(k, r["queued_at"]), r["queued_at"])
        for at in d.successes(r["request_id"]):
            delivered[k] = min(delivered.get(k, at), at)
    days = defaultdict(list)
    for k, at in queued.items():
        days[at.date()].append((delivered[k] - at).total_seconds() if k in delivered else None)
    got = {r.day: r for r in historian.delivery_latency(spark, folder).collect()}
    assert set(got) == set(days)
    for day, seconds in days.items():
        done = sorted(s for s in seconds if s is not None)
        assert (got[day].queued, got[day].delivered) == (len(seconds), len(done))
        for q, value in ((0.5, got[day].p50), (0.95, got[day].p95)):
            near = max(1, len(done) // 100)
            rank = math.ceil(q * len(done))
            assert (value is None) if not done else value in done[max(0, rank - 1 - near):rank + near]


def diffs_of(folder):
    """Versions with a non-empty object as diff, in order."""
    for v in sorted(rows(folder, "metric_versions"), key=lambda v: v["version_id"]):
        try:
            diff = json.loads(v["diff"])
        except ValueError:
            continue
        if isinstance(diff, dict) and diff:
            yield v, diff


def test_property_history(spark, folder):
    periods = defaultdict(list)
    for v, diff in diffs_of(folder):
        for key, value in diff.items():
            if isinstance(value, dict) and set(value) == {"old", "new"}:
                value = value["new"]
            known = periods[v["metric_id"], key]
            if not known or known[-1][1] != value or isinstance(known[-1][1], bool) != isinstance(value, bool):
                known.append((v["version_id"], value, v["changed_by"], v["changed_at"].replace(tzinfo=None)))
    want = {(*at, p[0]): (p[1:], after[3] if after else None)
            for at, known in periods.items() for p, after in zip(known, [*known[1:], None])}
    got = reports.property_history(spark, folder).collect()
    assert {(r.metric_id, r.key, r.version_id): ((json.loads(r.value_json), r.changed_by, r.valid_from), r.valid_to)
            for r in got} == want and len(got) == len(want)


def test_archive_keeps_what_is_in_use(spark, folder):
    given = defaultdict(list)
    for v in rows(folder, "metric_versions"):
        given[v["metric_id"]].append(v)
    keys = {v["version_id"]: set(diff) for v, diff in diffs_of(folder)}
    cut, want = 9, {}
    for versions in given.values():
        later: set[str] = set()
        for i, v in enumerate(sorted(versions, key=lambda v: -v["version_id"])):
            own = keys.get(v["version_id"], set())
            old = v["changed_at"].replace(tzinfo=None) < v["changed_at"].replace(
                year=2026, month=3, day=cut, hour=0, minute=0, second=0, microsecond=0, tzinfo=None)
            want[v["version_id"]] = old and i >= 2 and own <= later
            later |= own
    got = reports.archive_versions(spark, folder).collect()
    assert {r.version_id: r.archived for r in got} == want and len(got) == len(want)


def test_replay_uses_each_version_once(spark, folder):
    ids = {m["metric_id"]: m["uns_path"] for m in rows(folder, "metrics")}
    versions = [(v, diff) for v, diff in diffs_of(folder) if v["metric_id"] in ids]
    got = historian.replay_window(spark, folder, start=None, end=None, gap=3600).collect()
    assert sorted(x for r in got for x in r.event_ids) == sorted(f"{v['metric_id']}:{v['version_id']}" for v, _ in versions)
    last = {}
    for v, diff in versions:
        for key, value in diff.items():
            last[ids[v["metric_id"]], v["version_id"], key] = value
    for r in got:
        for key, text in r.changes:
            newest = max(v for v in r.versions if (r.uns_path, v, key) in last)
            assert json.loads(text) == last[r.uns_path, newest, key]
    inside = historian.replay_window(spark, folder).collect()
    assert all("2026-02-09" <= str(r.first_seen) and str(r.last_update) < "2026-03-09" for r in inside)


def test_preview_shows_what_is_not_held(spark, folder):
    from tagloom.jobs import pipelines
    held = Deliveries(folder).held()
    want = {}
    for row in pipelines.synced_metrics(spark, folder).collect():
        for key, text in row.properties:
            there = held.get(row.tag_id, {})
            value = json.loads(text)
            if key not in there or there[key] != value or isinstance(there[key], str) != isinstance(value, str):
                want[row.metric_id, key] = ("changed" if key in there else "added", there.get(key), value)
    got = historian.preview_sync(spark, folder).collect()
    assert {(r.metric_id, r.key): (r.status, None if r.old_json is None else json.loads(r.old_json), json.loads(r.new_json))
            for r in got} == want and len(got) == len(want)


def test_the_comparison_collects_no_table_on_the_driver(spark, small):
    from tagloom.operators import historian
    from tagloom.sources.tables import read_table
    metrics, properties, bodies, attempts = (read_table(spark, small, t) for t in (
        "metrics", "metric_properties", "request_bodies", "request_attempts"))
    held = historian.held_entries(bodies, attempts)
    plan = historian.catalog_parity(metrics, properties, held)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
