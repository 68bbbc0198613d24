"""Removing passages that occur more than once in a corpus, byte for byte.

The question is which windows of ``length`` bytes occur twice.  Sorting all
suffixes by their first ``length`` bytes would answer it, with a row for every
byte of the corpus.  Here nothing is sorted: runs of windows are grouped by
hashes of their text, and a run is cut into smaller ones only if that does not
settle all its windows:

1. Every window belongs to an anchor, the byte run inside it whose hash is
   smallest.  Equal windows have equal anchors, so the windows of an anchor that
   occurs once are unique.  About one byte in fifty starts an anchor.
2. Anchors that occur again are grouped by all the text that their windows
   span.  In a group of two or more, every window is repeated.
3. What is left lies where copies begin, end or differ.  There the windows of an
   anchor are cut into blocks.  If the text that all windows of a block share
   occurs once, they are unique; if all the text that they span occurs again,
   they are repeated.
4. Blocks that neither test settles are cut into single windows.

From each group that is found repeated, one member takes part in the next step
if others around the same text do, so that no partner is missed.

Groups are only counted, never gathered, so one passage may be in any number of
documents.
"""

from __future__ import annotations

import functools
import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from .bitmap import bitmap_of, in_bitmap, may_match
from .near_duplicates import mix
from .rows import id_and_text, staged

SLICE_BYTES = 1 << 20
#: Windows per block in the steps after the first.
BLOCKS = (12, 1)
RUN_DDL = "doc_id bigint, text_hash bigint, shared bigint, whole bigint, place bigint, first int, last int"
_PLACE = np.uint64((1 << 28) - 1)


@functools.lru_cache(maxsize=1)
def _tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each byte value, and the powers of an odd base and of its inverse modulo 2**64."""
    base = 0x9E3779B97F4A7C15 | 1
    values = mix(np.arange(1, 257, dtype=np.uint64))
    steps = np.ones((2, size + 1), np.uint64)
    steps[:, 1:] = np.array([[base], [pow(base, -1, 1 << 64)]], np.uint64)
    powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return values, *powers


class Hashed:
    """Hashes of any part of some bytes from running sums."""

    def __init__(self, data: np.ndarray):
        values, powers, self.inverse = _tables(1 << max(21, int(len(data)).bit_length()))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * powers[:len(data)], dtype=np.uint64)])

    def part(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.inverse[start])


def window_runs(data: np.ndarray, ends: np.ndarray, length: int, core: int):
    """Runs of neighbouring windows with one anchor: the first and last window's
    start, the anchor's start, and the hashes.  ``ends`` are the documents' ends;
    no window crosses one."""
    hashed, count = Hashed(data), len(data) - length + 1
    starts = np.arange(len(data) - core + 1)
    grams = hashed.part(starts, starts + core)
    lowest = (grams & ~_PLACE) | starts.astype(np.uint64)  # of equal hashes, the leftmost
    width, span = length - core + 1, 1
    while span * 2 <= width:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    lowest = np.minimum(lowest[:count], lowest[width - span:][:count])
    anchor = (lowest & _PLACE).astype(np.int64)
    doc = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    inside = np.arange(count) + length <= ends[doc[:count]]
    anchor[~inside] = -1
    edge = np.flatnonzero(np.diff(anchor)) + 1
    first, last = np.concatenate([[0], edge]), np.concatenate([edge, [count]]) - 1
    live = anchor[first] >= 0
    first, last = first[live], last[live]
    return hashed, doc[first], first, last, anchor[first], grams[anchor[first]]


def _blocks(first: np.ndarray, last: np.ndarray, anchor: np.ndarray, size: int, widest: int):
    """Cut runs of windows into blocks of ``size``, counted from the anchor
    backwards: the run of each block, its first and last window, and the nearest
    and farthest window that such a block can have."""
    near = (anchor - last) // size
    n = (anchor - first) // size - near + 1
    run = np.repeat(np.arange(len(n)), n)
    number = near[run] + np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
    start = anchor[run]
    nearest, farthest = start - number * size, start - np.minimum(number * size + size - 1, widest)
    return run, np.maximum(first[run], farthest), np.minimum(last[run], nearest), nearest, farthest


def _runs(length: int, core: int, cores=None, places=()):
    """A step from documents to runs of windows, with hashes of the text that
    they share and of all that they span.  With a bitmap of ``cores`` only runs
    around those come out.  Each bitmap of ``places`` picks runs and cuts them into smaller blocks."""
    def run(batches):
        for part, ends in _parts(batches, length):
            data = np.frombuffer(b"".join(part["text"].cast(pa.binary()).to_pylist()), np.uint8)
            hashed, doc, first, last, anchor, grams = window_runs(data, ends, length, core)
            ids, texts = (part[c].to_numpy(zero_copy_only=False).view(np.uint64) for c in ("doc_id", "text_hash"))
            offset = np.concatenate([[0], ends[:-1]])
            names = mix(ids + mix(texts))
            if cores is not None:
                keep = in_bitmap(cores.value, grams)
                doc, first, last, anchor, grams = (x[keep] for x in (doc, first, last, anchor, grams))
            shared, place = grams, mix(names[doc] + (first - offset[doc]).astype(np.uint64))
            for size, picked in zip(BLOCKS, places):
                keep = in_bitmap(picked.value, place)
                doc, first, last, anchor, grams = (x[keep] for x in (doc, first, last, anchor, grams))
                at, first, last, nearest, farthest = _blocks(first, last, anchor, size, length - core)
                doc, anchor, grams = doc[at], anchor[at], grams[at]
                shared = mix(hashed.part(nearest, farthest + length) + (anchor - nearest).astype(np.uint64))
                place = mix(names[doc] + (first - offset[doc]).astype(np.uint64))
            whole = mix(mix(hashed.part(first, last + length) + (anchor - first).astype(np.uint64)) + grams)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x.view(np.int64)) for x in (ids[doc], texts[doc], shared, whole, place)),
                 *(pa.array((x - offset[doc]).astype(np.int32)) for x in (first, last))],
                names=["doc_id", "text_hash", "shared", "whole", "place", "first", "last"])
    return run


def _parts(batches, length: int):
    """Parts of about ``SLICE_BYTES`` of text that can hold a window, with the ends of their texts."""
    for batch in batches:
        total = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False).astype(np.int64))
        begin = 0
        while begin < len(total):
            before = total[begin - 1] if begin else 0
            stop = max(begin + 1, int(np.searchsorted(total, before + SLICE_BYTES, "right")))
            if total[stop - 1] - before >= length:
                yield batch.slice(begin, stop - begin), total[begin:stop] - before
            begin = stop


def keyed(docs: DataFrame) -> DataFrame:
    """Documents under their id (-1 for none) and a hash of their text."""
    return id_and_text(docs).select(F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                                    "text", F.col("doc_id").isNull().alias("no_id"))


def repeated_spans(docs: DataFrame, length: int = 200, core: int | None = None) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``spans`` (lists of start and end): the bytes
    covered by strings of ``length`` bytes that also start elsewhere, in no
    order.  ``core`` is the length of the anchors."""
    core = core or max(1, length - 95)
    send = docs.sparkSession.sparkContext.broadcast
    texts = keyed(docs).select("doc_id", "text_hash", "text")
    key = ["shared", "whole"]

    cores = texts.mapInArrow(_runs(length, core), RUN_DDL).groupBy("shared").count().filter("count > 1")
    cores = send(bitmap_of(cores.select("shared")))
    places, found = [], []
    for _ in range(len(BLOCKS) + 1):
        runs = staged(texts.mapInArrow(_runs(length, core, cores, places), RUN_DDL), "repeated_runs")
        groups = runs.groupBy(*key).agg(F.count("*").alias("n"), F.min("place").alias("place"))
        if len(places) < len(BLOCKS):
            groups = staged(groups, "repeated_groups")
            mixed = groups.groupBy("shared").count().filter("count > 1").select("shared")
            places = [*places, send(bitmap_of(groups.join(mixed, "shared").select("place")))]
        found.append(runs.join(groups.filter("n > 1").select(*key), key).select("doc_id", "text_hash", "first", "last"))
    return functools.reduce(DataFrame.union, found).groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.array("first", F.col("last") + length)).alias("spans"))


REMOVED_DDL = "doc_id bigint, text binary, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"


def remove_repeats(docs: DataFrame, length: int = 200, core: int | None = None, texts: bool = True) -> DataFrame:
    """Every document without the bytes that ``repeated_spans`` finds, all copies included.

    ``text`` holds the remaining bytes (a cut may fall inside a character;
    without ``texts`` it is null), ``n_removed`` and ``n_spans`` count removed
    bytes and runs of them, and ``kept_sha256`` is the digest of what remains.
    A null text is empty.  Identical rows are copies of each other.
    """
    spans = staged(repeated_spans(docs, length, core), "repeated_spans")

    def cut(batches):
        for batch in batches:
            rows = []
            for doc_id, text, ranges, no_id in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "spans", "no_id"))):
                data = text.encode()
                gone, runs, kept, at = 0, 0, [], 0
                for start, end in sorted(ranges or ()):
                    if start > at or not runs:
                        kept.append(data[at:start])
                        runs, at = runs + 1, start
                    if end > at:
                        gone, at = gone + end - at, end
                kept.append(data[at:])
                rest = b"".join(kept)
                rows.append((None if no_id else doc_id, rest if texts else None, len(data), gone, runs,
                             hashlib.sha256(rest).hexdigest()))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), *[pa.int64()] * 3, pa.string()))],
                names=["doc_id", "text", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    key = ["doc_id", "text_hash"]
    rows = keyed(docs).withColumn("hit", may_match(spans.select(*key), *key))
    with_spans = rows.filter("hit").join(spans, key, "left").select("doc_id", "text", "spans", "no_id")
    others = rows.filter("NOT hit").select("doc_id", "text", F.lit(None).cast("array<array<int>>").alias("spans"), "no_id")
    return with_spans.union(others).mapInArrow(cut, REMOVED_DDL)
