"""Repair of made-up transcripts against a plain table of all turns and states."""

from __future__ import annotations

import random

from tagloom.llm import conversations as C


def plain(codes):
    """Least cost and edits, by keeping the best edits up to every state."""
    best = {C.START: (0, "")}
    follow = {C.START: "u", C.SYSTEM: "u", C.USER: "a", C.ASSISTANT: "u"}
    state_of = {"s": C.SYSTEM, "u": C.USER, "a": C.ASSISTANT}

    def with_insertions(found):
        for _ in range(3):
            for state, (cost, edits) in list(found.items()):
                after = state_of[follow[state]]
                found[after] = min(found.get(after, (cost + 2, edits + "I")), (cost + 2, edits + "I"))
        return found

    for code in codes:
        new = {}
        for state, (cost, edits) in with_insertions(best).items():
            ways = [(state, 3, "D")]
            if code != "x":
                ways.append((state_of[follow[state]], 2 + code.isupper(), "R"))
                if code.lower() == follow[state] or code.lower() == "s" and state == C.START:
                    ways.append((state_of[code.lower()], int(code.isupper()), "K"))
            for after, more, edit in ways:
                way = (cost + more, edits + edit)
                new[after] = min(new.get(after, way), way)
        best = new
    found = with_insertions(best)
    return min(found[s] for s in (C.START, C.ASSISTANT) if s in found)


def edits_of(codes):
    final = C._final(C._forward(codes, C.START))
    edits = C.stretch_edits(codes, C.START, final) if codes else ""
    return edits + C.ENDINGS[final]


def test_stretches_are_repaired_at_least_cost():
    rng = random.Random(3)
    for _ in range(3000):
        codes = "".join(rng.choices("xsuaoSUAO", k=rng.randint(0, 12)))
        assert edits_of(codes) == plain(codes)[1], codes
    for codes in ("u" * 900, "ua" * 400 + "x" + "au" * 300, "s" * 500):
        assert edits_of(codes) == plain(codes)[1]


def test_long_conversations_span_stretches(spark):
    rng = random.Random(4)
    roles = [rng.choice(["user", "assistant", "assistant", "system", "tool"]) for _ in range(5000)]
    texts = [f"line {i}" + rng.choice(".!?,") for i in range(5000)]
    turns = spark.createDataFrame([(7, i, r, t) for i, (r, t) in enumerate(zip(roles, texts))],
                                  "conv_id bigint, turn int, role string, text string").repartition(8)
    report = C.conversation_report(C.repair_conversations(turns)).first()
    codes = "".join((r[0] if r[0] in "sua" else "o").upper() if t[-1] == "," else r[0] if r[0] in "sua" else "o"
                    for r, t in zip(roles, texts))
    assert (report.cost, report.audit) == plain(codes)


def test_odd_rows(spark):
    rows = [(1, None, None, None, 5, "x"), (1, 2, "user", "Hello.", 6, None), (1, 2, "user", "Hello.", 7, None),
            (1, 9, "assistant", "Hi" + " \n\t" * 20_000, None, None), (None, 0, "user", "Lost?", None, None),
            (2, None, "system", "\x0b\x0c", None, None)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, place int, edit string")
    repaired = C.repair_conversations(turns)
    assert sorted((r.conv_id or 0, r.turn or 0, r.edit, r.role, r.fault or "") for r in repaired.collect()) == [
        (0, 0, "insert", "assistant", ""), (0, 0, "keep", "user", ""), (1, 0, "delete", "", "blank"),
        (1, 2, "delete", "user", "duplicate"), (1, 2, "keep", "user", ""), (1, 9, "keep", "assistant", "truncated"),
        (2, 0, "delete", "system", "blank")]
    report = {r.conv_id: r for r in C.conversation_report(repaired).collect()}
    assert tuple(report[1])[1:8] == (6, 1, 1, 1, 2, 7, "DKDK")
    assert C.conversation_report(C.repair_conversations(turns.limit(0))).count() == 0
