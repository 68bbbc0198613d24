"""Repair of chat transcripts: the cheapest edits that make roles alternate.

A whole conversation is an optional system turn and then pairs of user and
assistant turns.  Four states describe how far one has come: nothing yet, or
the last turn was of the system, the user or the assistant.  For every state
the least cost of reaching it and of finishing from it is a vector of four
numbers.  Where forward and backward vectors meet in the middle of a stretch,
the best crossing is fixed and both halves are solved alone, so a stretch needs
no table of all its turns.  Among equally cheap repairs the one with the least
letters (D, I, K, R) wins.

Turns are sorted over the whole cluster and cut into stretches of at most 1,024.
Stretches are summarised apart, joined through their summaries and then solved
apart, so a conversation of any length is spread over many tasks.

A null role or text counts as an empty one; null turn numbers come first; turns
of the same number are ordered by role and text; rows without a conversation id
form one conversation.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .rows import staged

START, SYSTEM, USER, ASSISTANT = range(4)
#: Which role may follow in each state, and the state that leads to.
LEGAL = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: What an inserted or changed turn becomes.
WANTED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
COST = {"K": 0, "R": 2, "I": 2, "D": 3}
OPEN_COST = 1
STRETCH_BITS = 10
BLANKS = " \t\n\x0b\x0c\r"
EDITS = {"K": "keep", "R": "rerole", "D": "delete", "I": "insert"}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """All turns of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with what
    to do about each, and the turns to insert.

    ``place`` and ``step`` give the order within a conversation.  ``edit`` is
    keep, rerole, delete or insert; ``role`` is the new role and ``old_role`` the
    given one; ``fault`` is blank, duplicate, truncated or null.
    """
    ordered = _ordered(turns)
    first = (ordered.groupBy("conv_id", "old_role", "digest").agg(F.min("place").alias("place"))
             .select("place", F.lit(True).alias("first")))
    fault = (F.when(F.col("ending") == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.col("ending").isin(".", "!", "?"), "truncated"))
    faults = (ordered.select("conv_id", "place", "old_role", "ending").join(first, "place", "left")
              .withColumn("fault", fault))
    edits = staged(_edits(faults.select("conv_id", "place", "fault", _code(F.col("fault"), F.col("old_role")))),
                   "conversation_edits")
    inserted = F.col("edit") == "insert"
    return ordered.join(edits, "place").select(
        "conv_id", "place", "step", F.when(~inserted, F.col("turn")).alias("turn"), "edit",
        F.coalesce("new_role", "old_role").alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
        F.when(~inserted, F.col("old_role")).alias("old_role"), "fault")


def _ordered(turns: DataFrame) -> DataFrame:
    """Every turn with its place in the order of all turns of all conversations."""
    text = F.coalesce("text", F.lit(""))
    rows = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit("")).alias("old_role"),
        text.alias("text"), F.right(F.rtrim(text, F.lit(BLANKS)), F.lit(1)).alias("ending"),
        F.unhex(F.sha2(text, 256)).alias("digest"))
    # The last key deals out turns that are copies of each other.
    keys = ["conv_id", "turn", "old_role", "text", F.monotonically_increasing_id()]
    return staged(rows.withColumn("arrival", keys.pop()).repartitionByRange(*keys, "arrival")
                  .sortWithinPartitions(*keys, "arrival").drop("arrival")
                  .withColumn("place", F.monotonically_increasing_id()), "ordered_turns")


def _code(fault: Column, role: Column) -> Column:
    """One letter per turn: x if it must go, else its role's initial or o for any
    other role, in upper case if it is truncated."""
    initial = F.left(role, F.lit(1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return (F.when(fault.isin("blank", "duplicate"), "x").when(fault == "truncated", F.upper(letter))
            .otherwise(letter).alias("code"))


def _edits(codes: DataFrame) -> DataFrame:
    """One row per edit: the turn's ``place``, ``step``, ``edit``, ``new_role`` and ``fault``."""
    in_order = F.array_sort(F.collect_list(F.struct("place", "code", "fault")))
    stretches = staged(
        codes.groupBy("conv_id", F.shiftright("place", STRETCH_BITS).alias("stretch")).agg(in_order.alias("rows"))
        .select("conv_id", "stretch", F.col("rows")[0]["place"].alias("first"), F.col("rows.fault").alias("faults"),
                F.array_join("rows.code", "").alias("codes")), "conversation_stretches")
    summaries = stretches.select("conv_id", "stretch", "codes").mapInArrow(
        _summarise, "conv_id bigint, stretch bigint, summary array<int>")
    parts = F.array_sort(F.collect_list(F.struct("stretch", "summary")))
    crossings = (summaries.groupBy("conv_id").agg(parts.alias("parts"))
                 .select(F.col("parts.stretch").alias("stretches"), F.col("parts.summary").alias("summaries"), "conv_id")
                 .mapInArrow(_cross, "conv_id bigint, stretch bigint, entry int, exit int, last boolean"))
    same = stretches["conv_id"].eqNullSafe(crossings["conv_id"]) & (stretches["stretch"] == crossings["stretch"])
    return (stretches.join(crossings, same).select("first", "codes", "faults", "entry", "exit", "last")
            .mapInArrow(_solve, "place bigint, step int, edit string, new_role string, fault string"))


def _moves(code: str) -> list[tuple[int, int, int, str]]:
    """Ways past one turn: state before, state after, cost and edits, insertions
    before the turn included; the best way for each pair of states."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    extra = OPEN_COST if code.isupper() else 0
    for before in LEGAL:
        state, inserted = before, ""
        for _ in range(3):  # a third insertion leads back to a state met before
            ways = [(state, COST["D"], "D")]
            if code != "x":
                ways.append((WANTED[state], COST["R"] + extra, "R"))
                if code.lower() in LEGAL[state]:
                    ways.append((LEGAL[state][code.lower()], COST["K"] + extra, "K"))
            for after, cost, edit in ways:
                way = (cost + COST["I"] * len(inserted), inserted + edit)
                best[before, after] = min(best.get((before, after), way), way)
            state, inserted = WANTED[state], inserted + "I"
    return [(*states, *way) for states, way in best.items()]


MOVES = {code: _moves(code) for code in "xsuaoSUAO"}
#: Insertions that complete a conversation from each state.
ENDINGS = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}

#: Per state that can be reached: its least cost, the rank of its edits among
#: those of all states, and the state before the last move.
Reached = dict[int, tuple[int, int, int]]


def _advance(reached: Reached, moves: list[tuple]) -> Reached:
    """Reached states after one more turn, or one more stretch."""
    best: dict[int, tuple] = {}
    for before, after, cost, order in moves:
        if before in reached:
            way = (reached[before][0] + cost, reached[before][1], order, before)
            if after not in best or way < best[after]:
                best[after] = way
    ranks = sorted(best, key=lambda state: best[state][1:3])
    return {state: (best[state][0], ranks.index(state), best[state][3]) for state in best}


@lru_cache(maxsize=1 << 14)
def _forward(codes: str, entry: int) -> Reached:
    reached: Reached = {entry: (0, 0, entry)}
    for code in codes:
        reached = _advance(reached, MOVES[code])
    return reached


def _backward(codes: str, exit: int) -> dict[int, int]:
    """The least cost from each state before ``codes`` to ``exit`` behind them."""
    left = {exit: 0}
    for code in reversed(codes):
        costs: dict[int, int] = {}
        for before, after, cost, _ in MOVES[code]:
            if after in left:
                costs[before] = min(costs.get(before, cost + left[after]), cost + left[after])
        left = costs
    return left


@lru_cache(maxsize=1 << 14)
def stretch_edits(codes: str, entry: int, exit: int) -> str:
    """The letters of the cheapest edits that lead from one state to another."""
    if len(codes) == 1:
        return next(edits for before, after, _, edits in MOVES[codes] if (before, after) == (entry, exit))
    middle = len(codes) // 2
    reached, left = _forward(codes[:middle], entry), _backward(codes[middle:], exit)
    crossing = min((s for s in reached if s in left), key=lambda s: (reached[s][0] + left[s], reached[s][1]))
    return stretch_edits(codes[:middle], entry, crossing) + stretch_edits(codes[middle:], crossing, exit)


def _final(reached: Reached) -> int:
    return min(reached, key=lambda s: (reached[s][0] + COST["I"] * len(ENDINGS[s]), reached[s][1]))


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and rank of going from each state to each other through a stretch."""
    for batch in batches:
        summaries = [[number for entry in LEGAL for state, (cost, rank, _) in _forward(codes, entry).items()
                      for number in (entry, state, cost, rank)] for codes in batch["codes"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], batch["stretch"], pa.array(summaries, pa.list_(pa.int32()))],
            names=["conv_id", "stretch", "summary"])


def _cross(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The states in which the best repair enters and leaves each stretch."""
    schema = pa.schema([("conv_id", pa.int64()), ("stretch", pa.int64()), ("entry", pa.int32()),
                        ("exit", pa.int32()), ("last", pa.bool_())])
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            trail: list[Reached] = [{START: (0, 0, START)}]
            for flat in row["summaries"]:
                trail.append(_advance(trail[-1], list(zip(*[iter(flat)] * 4))))
            state = _final(trail[-1])
            for number in range(len(trail) - 1, 0, -1):
                before = trail[number][state][2]
                rows.append((row["conv_id"], row["stretches"][number - 1], before, state, number == len(trail) - 1))
                state = before
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("place", pa.int64()), ("step", pa.int32()), ("edit", pa.string()),
                        ("new_role", pa.string()), ("fault", pa.string())])
    names = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            edits = stretch_edits(row["codes"], row["entry"], row["exit"])
            edits += ENDINGS[row["exit"]] if row["last"] else ""
            turn, step, state = 0, 0, row["entry"]
            for edit in edits:
                # Insertions after the last turn belong to that turn.
                index = min(turn, len(row["codes"]) - 1)
                role = None
                if edit == "K":
                    state = LEGAL[state][row["codes"][index].lower()]
                elif edit != "D":
                    state = WANTED[state]
                    role = names[state]
                rows.append((row["first"] + index, step, EDITS[edit], role,
                             None if edit == "I" else row["faults"][index]))
                step += 1
                turn += edit != "I"
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def conversation_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`: missing turn
    numbers, faults, neighbouring roles that may not follow each other, the cost
    and letters of its edits, and the hash of the repaired transcript.  The turns
    of a conversation are hashed one after the other, without holding them."""
    schema = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
              "cost bigint, audit string, repaired_sha256 string")
    return (repaired.select("conv_id", "place", "step", "turn", "edit", "role", "text", "old_role", "fault")
            .repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").mapInArrow(_report, schema))


class _Tally:
    """What has been seen of one conversation."""

    def __init__(self) -> None:
        self.first = self.last = None
        self.turns = self.illegal = self.cost = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.before: str | None = None
        self.audit: list[str] = []
        self.text = hashlib.sha256()
        self.empty = True

    def add(self, turn, edit, role, text, old_role, fault) -> None:
        self.audit.append(edit[0].upper())
        self.cost += COST[self.audit[-1]] + (OPEN_COST if fault == "truncated" and edit != "delete" else 0)
        if edit != "delete":
            self.text.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode("utf-8", "surrogatepass"))
            self.empty = False
        if edit == "insert":
            return
        if fault:
            self.faults[fault] += 1
        if self.before is not None and self.before + old_role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = old_role[:1]
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.turns += turn != self.last
            self.last = turn

    def row(self, conversation: int | None) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (conversation, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit),
                self.text.hexdigest())


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64()] * 7 + [pa.string()] * 2
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    current, tally = None, None
    for batch in batches:
        done = []
        columns = [batch[c].to_pylist() for c in ("conv_id", "turn", "edit", "role", "text", "old_role", "fault")]
        for conversation, *turn in zip(*columns):
            if tally is None or conversation != current:
                if tally is not None:
                    done.append(tally.row(current))
                current, tally = conversation, _Tally()
            tally.add(*turn)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names=names)
    if tally is not None:
        yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(tally.row(current), kinds)], names=names)
