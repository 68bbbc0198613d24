"""Groups of near-duplicate documents by weighted Jaccard similarity.

A document is the multiset of its five-word shingles.  Its signature comes from
Poisson processes over shingles and weights: every shingle has one process for
each power-of-two range of weights, so a heavy shingle costs a few processes
more, not one for each repetition.  The earliest points, about nine for each
place of the signature, settle it, and later ones are never drawn.  Two
signatures agree in a place with a probability equal to the similarity.

Documents that agree in a whole band of places meet in a bucket, and the overlap
of their multisets decides.  Each is first compared with a few members of its
buckets, which settles most groups.  Then every pair that shares a bucket but no
group yet is compared, so that no link between groups is missed.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from .bitmap import may_match
from .components import connected_components
from .rows import id_and_text, plain_words, slices, staged

SHINGLE = 5
BANDS, BAND_ROWS = 25, 5
#: With this many points per place on average, about one document in fifty needs a second, longer draw.
POINTS_PER_PLACE = 9.0
REMEMBERED_WORDS = 500_000
#: Documents that a task compares with as many others at a time; a long one counts once more per 4,096 shingles.
CELL = 256


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found


@functools.cache
def word_hashes() -> WordHashes:
    return WordHashes()


def shingle_counts(text: str, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct ``size``-word shingles and how often each occurs.
    A shorter text is one shingle; a text without words has none."""
    words = plain_words(text)
    h = np.fromiter(map(word_hashes().__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    if not size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        total = mix(total + h[i:len(h) - size + 1 + i])
    return np.unique(total, return_counts=True)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two multisets."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    return float(shared / max(1, a[1].sum() + b[1].sum() - shared))


def signatures(multisets: list[tuple[np.ndarray, np.ndarray]], places: int) -> np.ndarray:
    """One row per multiset: the time of the earliest point in each place.
    Times are drawn from hashes, so equal times mean the same point."""
    out = np.full((len(multisets), places), np.inf)
    todo = np.array([k for k, (_, w) in enumerate(multisets) if len(w)], np.int64)
    horizon = np.array([places * POINTS_PER_PLACE / max(1, w.sum()) for _, w in multisets])
    while len(todo):
        doc = np.repeat(todo, [len(multisets[k][0]) for k in todo])
        shingle, weight = (np.concatenate([multisets[k][part] for k in todo]) for part in (0, 1))
        first = 0  # the range of weights [first, first + width) has a process of rate ``width``
        while len(doc):
            width = max(1, first)
            _draw(out, doc, mix(shingle + np.uint64(first)), weight, first, width, horizon[doc])
            first += width
            more = weight > first
            doc, shingle, weight = doc[more], shingle[more], weight[more]
        todo = todo[np.isinf(out[todo]).any(axis=1)]
        horizon[todo] *= 2
    return out


def _draw(out, doc, seed, weight, first, width, horizon) -> None:
    """Draw each process's points in order of time up to the horizon of its document."""
    places, time = np.uint64(out.shape[1]), np.zeros(len(doc))
    while len(doc):
        seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((seed >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / width
        live = time <= horizon
        doc, seed, weight, horizon, time = doc[live], seed[live], weight[live], horizon[live], time[live]
        chance = mix(~seed)
        hit = first + (chance >> np.uint64(32)) % np.uint64(width) < weight
        place = (chance & np.uint64(0xFFFFFFFF)) % places
        np.minimum.at(out, (doc[hit], place[hit].astype(np.int64)), time[hit])


def band_keys(times: np.ndarray, bands: int) -> np.ndarray:
    bits = times.view(np.uint64).reshape(len(times), bands, -1)
    key = np.repeat(np.arange(bands, dtype=np.uint64)[None, :], len(times), axis=0)
    for i in range(bits.shape[2]):
        key = mix(key + bits[:, :, i])
    return key.view(np.int64)


def sign_documents(docs: DataFrame, bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """``doc_id``, ``content`` (a digest that equal texts share; null without words),
    ``load`` (what the text counts towards ``CELL``) and the ``bands`` of the signature."""
    def sign(batches):
        for part, texts in slices(batches):
            multisets = [shingle_counts(t) for t in texts]
            keys = band_keys(signatures(multisets, bands * band_rows), bands)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"],
                 pa.array([xxhash.xxh3_128_digest(t.encode("utf-8", "surrogatepass")) if len(m[0]) else None
                           for t, m in zip(texts, multisets)], pa.binary()),
                 pa.array([1 + len(m[0]) // 4096 for m in multisets], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * bands, pa.int32()), pa.array(keys.ravel()))],
                names=["doc_id", "content", "load", "bands"])

    return id_and_text(docs).mapInArrow(sign, "doc_id bigint, content binary, load bigint, bands array<bigint>")


def shared_buckets(signed: DataFrame) -> DataFrame:
    """Every ``node`` in every ``bucket`` of two or more, with the bucket's ``size`` and the two
    members, ``low`` and ``high``, that come first and last in an order that differs between buckets."""
    places = signed.select("node", "load", F.explode("bands").alias("bucket"))
    order = F.xxhash64("bucket", "node")
    hubs = places.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min_by("node", order).alias("low"), F.max_by("node", order).alias("high"))
    return places.join(hubs.filter("low <> high"), "bucket")


def candidate_pairs(buckets: DataFrame) -> DataFrame:
    """``a``, ``b``: each member of a bucket with its ``low`` and ``high``, and in
    buckets of four or more also with the member that shares most buckets with others.
    The original of many copies is such a member, even if the copies differ."""
    crowded = buckets.filter("size > 3")
    met = crowded.groupBy("node").agg(F.sum("size").alias("met"))
    centres = crowded.join(met, "node").groupBy("bucket").agg(F.max_by("node", F.struct("met", "node")).alias("b"))
    pairs = buckets.select(F.col("node").alias("a"), F.explode(F.array("low", "high")).alias("b")).union(
        crowded.join(centres, "bucket").select(F.col("node").alias("a"), "b"))
    return pairs.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def texts_of(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents in the only column of ``nodes``."""
    nodes = staged(nodes.toDF("doc_id").distinct(), "near_duplicates")
    return staged(id_and_text(docs).filter(may_match(nodes, "doc_id")).join(nodes, "doc_id", "left_semi"), "near_duplicates")


def verified_pairs(pairs: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose texts are at least ``threshold`` similar."""
    texts = texts_of(pairs.select(F.explode(F.array("a", "b"))), docs)

    def verify(batches):
        last, counts = None, None
        for batch in batches:
            for part, left in slices(iter([batch]), "text_a"):
                keep = []
                for a, b in zip(left, part["text_b"].to_pylist()):
                    if b != last:
                        last, counts = b, shingle_counts(b)
                    keep.append(similarity(shingle_counts(a), counts) >= threshold)
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sides = [texts.select(F.col("doc_id").alias(s), F.col("text").alias(f"text_{s}")) for s in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "text_a", "text_b").mapInArrow(
        verify, "a bigint, b bigint")


def links_between_groups(buckets: DataFrame, roots: DataFrame, docs: DataFrame, threshold: float,
                         cell: int = CELL) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all groups with similar members in a common bucket.

    ``roots`` has the groups known so far.  The members of a bucket are dealt into
    cells, and every two cells meet in a task of their own, but for those of the
    bucket's largest group among themselves.  Tasks return no more pairs than
    they need to connect their groups.
    """
    members = buckets.filter("size > 3").join(roots, "node", "left").select(
        "bucket", "node", "load", F.coalesce("root", "node").alias("root"))
    mixed = members.groupBy("bucket", "root").agg(F.sum("load").alias("load")).groupBy("bucket").agg(
        F.max_by("root", F.struct("load", "root")).alias("largest"), F.max("load").alias("inside"),
        (F.sum("load") - F.max("load")).alias("outside")).filter("outside > 0").select(
        "bucket", "largest", F.ceil(F.col("inside") / cell).alias("inner"), F.ceil(F.col("outside") / cell).alias("outer"))
    dealt = staged(members.join(mixed, "bucket").withColumn("inside", F.expr("root = largest")).withColumn(
        "cell", F.expr("if(inside, outer + pmod(xxhash64(node), inner), pmod(xxhash64(node), outer))")).withColumn(
        "other", F.explode(F.expr("sequence(0L, if(inside, outer, outer + inner) - 1)"))).select(
        "bucket", F.least("cell", "other").alias("first"), F.greatest("cell", "other").alias("second"),
        "cell", "node", "root"), "near_duplicates")
    texts = texts_of(dealt.select("node"), docs).withColumnRenamed("doc_id", "node")

    def link(key, rows):
        cells, nodes, groups = (rows[c].to_numpy() for c in ("cell", "node", "root"))
        found = connecting_pairs([shingle_counts(t) for t in rows["text"].to_pylist()], groups,
                                 np.flatnonzero(cells == key[1].as_py()), np.flatnonzero(cells == key[2].as_py()), threshold)
        return pa.table({"a": pa.array([nodes[i] for i, _ in found], pa.int64()),
                         "b": pa.array([nodes[j] for _, j in found], pa.int64())})

    return dealt.join(texts, "node").groupBy("bucket", "first", "second").applyInArrow(link, "a bigint, b bigint")


def connecting_pairs(multisets: list[tuple[np.ndarray, np.ndarray]], groups: np.ndarray, left: np.ndarray,
                     right: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Pairs of similar multisets, one from ``left`` and one from ``right``, that
    join all ``groups`` which any such pair joins."""
    groups, found = groups.copy(), []
    shingles, places = np.unique(np.concatenate([multisets[k][0] for k in right]), return_inverse=True)
    weights = np.concatenate([multisets[k][1] for k in right])
    starts = np.cumsum([0] + [len(multisets[k][0]) for k in right[:-1]])
    totals, here = np.add.reduceat(weights, starts), np.zeros(len(shingles), np.int64)
    for i in left:
        if (groups[right] == groups[i]).all():
            continue
        _, mine, theirs = np.intersect1d(multisets[i][0], shingles, assume_unique=True, return_indices=True)
        here[theirs] = multisets[i][1][mine]
        shared = np.add.reduceat(np.minimum(here[places], weights), starts)
        here[theirs] = 0
        for j in right[shared / (multisets[i][1].sum() + totals - shared) >= threshold]:
            if groups[j] != groups[i]:
                found.append((i, j))
                groups[groups == groups[j]] = groups[i]
    return found


def group_near_duplicates(docs: DataFrame, threshold: float = 0.8, bands: int = BANDS,
                          band_rows: int = BAND_ROWS) -> DataFrame:
    """``doc_id`` and ``group_id`` for every row: the smallest ``doc_id`` among the
    documents that a chain of similar pairs connects.

    Equal texts form one node first.  A text without words is in no group but
    its own, and rows that share a ``doc_id`` count as one document.  A pair at
    the default threshold meets in some band with a probability of 0.99995.
    """
    signed = staged(sign_documents(docs, bands, band_rows), "near_duplicates")
    nodes = staged(signed.filter("content IS NOT NULL AND doc_id IS NOT NULL").groupBy("content").agg(
        F.min("doc_id").alias("node"), F.first("load").alias("load"), F.first("bands").alias("bands")), "near_duplicates")
    buckets = staged(shared_buckets(nodes), "near_duplicates")
    pairs = staged(candidate_pairs(buckets), "near_duplicates")
    roots = connected_components(verified_pairs(pairs, docs, threshold))
    more = staged(links_between_groups(buckets, roots, docs, threshold), "near_duplicates")
    if not more.isEmpty():
        roots = connected_components(more.union(roots))
    shared = signed.join(nodes.select("content", "node"), "content").filter("doc_id <> node").select(
        F.col("doc_id").alias("a"), F.col("node").alias("b"))
    near = shared.join(roots, F.col("b") == F.col("node"), "left").select(
        "a", F.coalesce("root", "b").alias("root"))
    known = roots.select(F.col("node").alias("a"), "root").union(near).groupBy("a").agg(F.min("root").alias("root"))
    return signed.select("doc_id").join(known, F.col("doc_id") == F.col("a"), "left").select(
        "doc_id", F.coalesce("root", "doc_id").alias("group_id"))


def one_of_each_group(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs``, with all their columns, but those whose group has a smaller ``doc_id``."""
    copies = group_near_duplicates(docs, threshold).filter("doc_id <> group_id").select(
        F.col("doc_id").alias("_copy")).distinct()
    return docs.join(copies, F.col("doc_id") == F.col("_copy"), "left_anti")
