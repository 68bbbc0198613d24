"""Scoring documents with a backoff language model learned from the corpus.

All words have a smoothed unigram probability.  Sequences of two and three words
that recur get one of their own.  Each history of
such a sequence is a state of an automaton: an arc for every word known to
follow it, and a failure arc, weighted with the probability left for all other
words, to the state of the shorter history.  A text is scored in one pass from
left to right.

Word counts do not fit into a task when the corpus is large.  So documents are
kept in chunks of about a million words, numbered within their chunk.  Words and
sequences are told apart by 64-bit hashes and counted in parts of the range of
these.  Each chunk asks the parts for the totals of its words, then which of its
pairs may recur, then for the totals of the sequences made of these, then for the
weights of its failure arcs, and follows the automaton through its own texts.
Chunks and answers are kept in the same buckets, so that only questions and
answers are exchanged, never texts.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from .near_duplicates import mix
from .rows import id_and_text, slices, staged_by

CHUNK_WORDS = 1 << 20
#: Training words for each part of the range of hashes.
PART_WORDS = 1 << 21
#: How often training documents must have a sequence for it to count.
LEAST_COUNT = 2
DISCOUNT = 0.5
END = b""

CHUNK_DDL = ("chunk bigint, doc_ids array<bigint>, learned array<boolean>, sizes array<int>, taught bigint, "
             "ids binary, hashes binary")
SCORE_DDL = ("doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
             "base_score double, score double")


def held_out_seventh(doc_id: int | None) -> bool:
    """One document in seven, chosen by its id, is kept out of training."""
    return zlib.crc32(str(doc_id).encode()) % 7 == 2


def number_words(docs: DataFrame, held_out: Callable[[int | None], bool], chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """Chunks of documents as word numbers, with the hashes of each chunk's words and
    the length of its training documents.  Every document ends with the word ``END``."""
    def run(batches):
        chunk = TaskContext.get().partitionId() << 24
        numbers, ids, sizes, docs_in, learned = defaultdict(count().__next__), [], [], [], []

        def row():
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
            return pa.RecordBatch.from_pylist([{
                "chunk": chunk, "doc_ids": docs_in, "learned": learned, "sizes": sizes,
                "taught": sum(n for n, taught in zip(sizes, learned) if taught),
                "ids": packed(np.concatenate(ids)), "hashes": packed(hashes)}], schema=_CHUNK_SCHEMA)

        words = 0
        for part, texts in slices(batches):
            for doc_id, text in zip(part["doc_id"].to_pylist(), texts):
                tokens = text.encode("utf-8", "surrogatepass").lower().split()
                tokens.append(END)
                ids.append(np.fromiter(map(numbers.__getitem__, tokens), np.int32, len(tokens)))
                sizes.append(len(tokens))
                docs_in.append(doc_id)
                learned.append(not held_out(doc_id))
                words += len(tokens)
                if words >= chunk_words:
                    yield row()
                    chunk, words = chunk + 1, 0
                    numbers, ids, sizes, docs_in, learned = defaultdict(count().__next__), [], [], [], []
        if ids:
            yield row()

    return id_and_text(docs).mapInArrow(run, CHUNK_DDL)


_CHUNK_SCHEMA = pa.schema([
    ("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("learned", pa.list_(pa.bool_())),
    ("sizes", pa.list_(pa.int32())), ("taught", pa.int64()), ("ids", pa.binary()), ("hashes", pa.binary())])


def packed(numbers: np.ndarray) -> bytes:
    """Compressed numbers: first the lowest byte of each, then the next one of each, and so on."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def rounded(values: np.ndarray) -> np.ndarray:
    """To eleven digits: the last bytes of a number do not compress."""
    return (values.view(np.uint64) & ~np.uint64(0xFFFF)).view(np.float64)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    columns = np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(columns.T).view(kind).reshape(-1)


@dataclass
class BackoffAutomaton:
    """State 0 has no history.  ``arcs`` lead from a state and a word to
    what the longer history adds to the word's unigram log-probability and to
    the next state."""
    starts: list[int]
    arcs: dict[tuple[int, int], tuple[float, int]] = field(default_factory=dict)
    failure: list[tuple[float, int]] = field(default_factory=lambda: [(0.0, 0)])

    def extra(self, words: Iterable[int]) -> float:
        """What the histories add to the unigram score of a text; the end of a text is -1."""
        total, state, arcs, failure, starts = 0.0, 0, self.arcs.get, self.failure, self.starts
        for word in words:
            while state:
                arc = arcs((state, word))
                if arc:
                    total += arc[0]
                    state = arc[1]
                    break
                weight, state = failure[state]
                total += weight
            else:
                state = starts[word]
        return total


def build_automaton(unigrams: list[int], tokens: int, vocabulary: int,
                    sequences: dict[tuple[int, ...], int],
                    left: dict[tuple[int, ...], float] | None = None) -> BackoffAutomaton:
    """From counts of words and of kept sequences (of two and three).
    Probabilities of all words after any history add up to one.  ``left`` has the
    failure weight of every history if ``sequences`` are only some of those kept."""
    single = [(n + 1) / (tokens + vocabulary + 1) for n in unigrams]
    followers: dict[tuple[int, ...], list[int]] = defaultdict(list)
    for s in sequences:
        followers[s[:-1]].append(s[-1])
    histories = sorted(followers if left is None else left, key=lambda h: (len(h), h))
    state = {h: i + 1 for i, h in enumerate(histories)} | {(): 0}
    seen = {(w,): n for w, n in enumerate(unigrams)} | sequences
    given, left = left is not None, left or {}

    def probability(word: int, history: tuple[int, ...]) -> float:
        if not history:
            return single[word]
        if history + (word,) in sequences:
            return (sequences[history + (word,)] - DISCOUNT) / seen[history]
        return left.get(history, 1.0) * probability(word, history[1:])

    def longest(history: tuple[int, ...]) -> int:
        while history not in state:
            history = history[1:]
        return state[history]

    out = BackoffAutomaton([longest((w,)) for w in range(len(unigrams))] + [0])
    for h in histories:
        if not given:
            kept = sum(probability(w, h) for w in followers[h])
            below = sum(probability(w, h[1:]) for w in followers[h])
            left[h] = max(1 - kept, 1e-9) / max(1 - below, 1e-9)
        out.failure.append((math.log10(left[h]), longest(h[1:])))
        for w in followers[h]:
            out.arcs[state[h], w] = (math.log10(probability(w, h) / single[w]), longest((h + (w,))[-2:]))
    return out


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, where one of each is, and which of them every key is."""
    order = keys.argsort()
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    place = np.empty(len(keys), np.int32)
    place[order] = np.cumsum(new) - 1
    return ordered[new], order[new], place


#: What chunks ask for, one after the other, and the kind of number in the answers.
QUESTIONS = {"words": np.int64, "recurring": np.uint8, "sequences": np.int64, "weights": np.float64}


class ChunkSequences:
    """The words and sequences of a chunk as far as its questions have been answered.

    ``keys`` and ``values()`` are its next question: hashes in order, and what this chunk adds to each."""

    def __init__(self, row: dict, tokens: int, vocabulary: int):
        self.ids, self.hashes = unpacked(row["ids"], np.int32), unpacked(row["hashes"], np.uint64)
        self.taught, self.words = np.repeat(np.array(row["learned"], bool), row["sizes"]), tokens + vocabulary + 1
        self.order = self.hashes.argsort()
        self.keys = self.hashes[self.order]
        self.values = lambda: np.bincount(self.ids, self.taught, len(self.hashes))[self.order]
        for name, read in zip(QUESTIONS, (self._read_words, self._read_recurring, self._read_sequences,
                                          self._read_weights)):
            if name in row:
                kind = QUESTIONS[name]
                read(np.concatenate([np.zeros(0, kind), *(unpacked(a["answer"], kind) for a in row[name] or ())]))

    def _read_words(self, found: np.ndarray) -> None:
        """Next: how often training documents have each pair of words."""
        self.totals = np.empty(len(found), np.int64)
        self.totals[self.order] = found >> 1
        self.single = (self.totals + 1) / self.words
        h = self.hashes[self.ids]
        # A sequence cannot recur more often than its words do.
        able = (h != _END_HASH) & (self.totals[self.ids] >= LEAST_COUNT)
        self.twos = np.flatnonzero(able[:-1] & able[1:])
        self.two = mix(mix(h[self.twos]) + h[self.twos + 1])
        self._count(self.two, self.twos)

    def _count(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        # The last byte is left out: it would cost the exchange more than it tells.
        self.keys, first, self.place = distinct(hashes & ~np.uint64(255))
        self.values = lambda: np.bincount(self.place, self.taught[starts], len(self.keys))
        return first

    def _read_recurring(self, found: np.ndarray) -> None:
        """Next: how often they have each pair that may recur, and each triple of two such pairs."""
        may = found[self.place] > 0
        twos, two = self.twos[may], self.two[may]
        recurs = np.zeros(len(self.ids), bool)
        recurs[twos] = True
        longer = recurs[twos + 1]
        threes = twos[longer]
        starts = np.concatenate([twos, threes])
        first = self._count(np.concatenate([two, mix(two[longer] + self.hashes[self.ids[threes + 2]])]), starts)
        self.start, self.triple = starts[first], first >= len(twos)
        self.pair_at, self.triple_at = (np.full(len(self.ids), -1, np.int32) for _ in range(2))
        self.pair_at[twos], self.triple_at[threes] = self.place[:len(twos)], self.place[len(twos):]
        self.twos = self.two = None

    def _read_sequences(self, found: np.ndarray) -> None:
        """Next: the probability of the followers of each history with it and without its first word.
        One chunk alone speaks for each sequence."""
        self.kept = (found >> 1).astype(float)
        mine = (found & 1 > 0) & (self.kept > 0)
        pairs, triples = np.flatnonzero(mine & ~self.triple), np.flatnonzero(mine & self.triple)
        # A pair's weight matters where no kept triple goes on from it.
        asked = np.zeros(len(self.kept), bool)
        asked[self.pair_at[(self.pair_at >= 0) & (np.append(self.kept, 0.0)[self.triple_at] == 0)]] = True
        asked[self.pair_at[self.start[triples]]] = True
        self.word_histories = np.flatnonzero(self.totals >= LEAST_COUNT)
        self.pair_histories = np.flatnonzero(asked & (self.kept > 0))
        keys = np.concatenate([self.hashes[self.word_histories], self.keys[self.pair_histories]])
        self.order = keys.argsort()
        self.keys, self.place = keys[self.order], None
        self.values = lambda: self._followers(pairs, triples)

    def _followers(self, pairs: np.ndarray, triples: np.ndarray) -> np.ndarray:
        word, last = self.ids[self.start[pairs]], self.ids[self.start[pairs] + 1]
        after_words = (self.kept[pairs] - DISCOUNT) / self.totals[word], self.single[last]
        # The last two words of a triple recur whenever it does.
        start = self.start[triples]
        pair, below, middle = self.pair_at[start], self.pair_at[start + 1], self.ids[start + 1]
        after_pairs = ((self.kept[triples] - DISCOUNT) / self.kept[pair],
                       (self.kept[below] - DISCOUNT) / self.totals[middle])
        return rounded(np.stack([np.concatenate([
            np.bincount(word, w, len(self.hashes))[self.word_histories],
            np.bincount(pair, p, len(self.kept))[self.pair_histories]])[self.order]
            for w, p in zip(after_words, after_pairs)], axis=1))

    def _read_weights(self, found: np.ndarray) -> None:
        weights = np.empty(len(found))
        weights[self.order] = found
        self.after_word, self.after_pair = np.zeros(len(self.hashes)), np.zeros(len(self.kept))
        self.after_word[self.word_histories] = weights[:len(self.word_histories)]
        self.after_pair[self.pair_histories] = weights[len(self.word_histories):]

    def extra(self) -> np.ndarray:
        """What the histories add to the unigram score of each word: what ``BackoffAutomaton``
        adds on its way.  Its state depends on the last two words alone, so all words are scored at once."""
        def log(values, where):
            return np.log10(values, out=np.zeros(len(where)), where=where)

        kept, after_pair = np.append(self.kept, 0.0), np.append(self.after_pair, 0.0)  # place -1: no sequence
        pairs, triples = kept[self.pair_at], kept[self.triple_at]
        single, history = self.single[self.ids], self.totals[self.ids]
        out = np.zeros(len(self.ids))
        known, weight = pairs[:-1] > 0, self.after_word[self.ids[:-1]]
        out[1:] = log(np.where(known, (pairs[:-1] - DISCOUNT) / np.maximum(history[:-1], 1) / single[1:], weight),
                      known | (weight > 0))
        known, weight = triples[:-2] > 0, after_pair[self.pair_at[:-2]]
        longer = log(np.where(known, (triples[:-2] - DISCOUNT) / np.maximum(pairs[:-2], 1) / single[2:], weight),
                     known | (weight > 0))
        out[2:] = np.where(known, longer, out[2:] + longer)
        return out


_END_HASH = np.uint64(xxhash.xxh64_intdigest(END))


def pack_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """The first 40 bits of sorted keys as steps from one to the next, with counts up to ``LEAST_COUNT``.
    All first bytes come first, then all second ones, so that the last ones, mostly zero, compress well."""
    steps = np.diff(keys >> np.uint64(24), prepend=np.uint64(0)) << np.uint64(2)
    steps |= np.minimum(counts, LEAST_COUNT).astype(np.uint64)
    return steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].T.tobytes()


def unpack_counts(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(packed, np.uint8).reshape(6, -1)
    steps = np.zeros((planes.shape[1], 8), np.uint8)
    steps[:, :6] = planes.T
    steps = steps.view("<u8")[:, 0]
    return np.cumsum(steps >> np.uint64(2)), (steps & np.uint64(3)).astype(np.int32)


def ask_parts(chunks: DataFrame, question: str, tokens: int, vocabulary: int, part_words: int) -> DataFrame:
    """Add up what all chunks have for each key and answer every chunk, in the order of its keys.
    ``n_keys`` adds up to the number of distinct keys that training documents have.

    Most pairs do not recur.  So the first question about them sends short hashes, which may
    be shared, and only tells which pairs may recur; the next one counts these exactly."""
    parts, short = tokens // part_words + 1, question == "recurring"
    kind = np.float64 if question == "weights" else np.int32

    def ask(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                chunk = ChunkSequences(row, tokens, vocabulary)
                keys, values = chunk.keys, chunk.values().astype(kind)
                part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                starts = np.flatnonzero(np.diff(part, prepend=-1))
                cuts = list(zip(starts, [*starts[1:], len(keys)]))
                if short:
                    sent = [packed(np.frombuffer(pack_counts(keys[a:b], values[a:b]), np.uint8)) for a, b in cuts], None
                else:
                    sent = ([packed(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in cuts],
                            [packed(values[a:b]) for a, b in cuts])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[starts]), pa.array([row["chunk"]] * len(cuts), pa.int64()),
                     *(pa.array(x or [b""] * len(cuts), pa.binary()) for x in sent)],
                    names=["part", "chunk", "keys", "values"])

    def answer(rows):
        rows = rows.sort_by("chunk")
        if short:
            sent = [unpack_counts(unpacked(k, np.uint8).tobytes()) for k in rows["keys"].to_pylist()]
        else:
            sent = [(np.cumsum(unpacked(k, np.uint64)), unpacked(v, kind)) for k, v in zip(
                rows["keys"].to_pylist(), rows["values"].to_pylist())]
        ends = np.cumsum([len(k) for k, _ in sent])
        keys, values = (np.concatenate(x) for x in zip(*sent))
        _, first, place = distinct(keys)
        sums = [np.bincount(place, v) for v in values.reshape(len(keys), -1).T]
        if short:
            out = (sums[0] >= LEAST_COUNT)[place]
        elif question == "weights":
            left = [np.maximum(1 - s, 1e-9) for s in sums]
            out = rounded(np.where(sums[0] > 0, left[0] / left[1], 0.0))[place]
        else:
            # Twice the total, and one more for the chunk that speaks for the key from now on.
            least = 1 if question == "words" else LEAST_COUNT
            out = 2 * np.where(sums[0] >= least, sums[0], 0).astype(np.int64)[place]
            out[first] += 1
        n_keys = [int((sums[0] > 0).sum())] + [0] * (len(ends) - 1)
        found = [packed(x) for x in np.split(out.astype(QUESTIONS[question]), ends[:-1])]
        return pa.table({"chunk": rows["chunk"], "part": rows["part"], "n_keys": pa.array(n_keys, pa.int64()),
                         "answer": pa.array(found, pa.binary())})

    answers = chunks.mapInArrow(ask, "part bigint, chunk bigint, keys binary, values binary").groupBy(
        "part").applyInArrow(answer, "chunk bigint, part bigint, n_keys bigint, answer binary")
    return staged_by(answers.groupBy("chunk").agg(
        F.sum("n_keys").alias("n_keys"), F.array_sort(F.collect_list(F.struct("part", "answer"))).alias(question)),
        "chunk", "language_model")


def score_documents(docs: DataFrame, held_out: Callable[[int | None], bool] = held_out_seventh,
                    chunk_words: int = CHUNK_WORDS, part_words: int = PART_WORDS) -> DataFrame:
    """Learn from the documents that ``held_out`` leaves and score all of them.

    Per document: ``n_tokens`` (with the end), ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` (unigrams alone) and ``score`` (the whole
    model), both as log10 probabilities.  Letters A-Z count as lower case; a
    null text is an empty one.
    """
    chunks = staged_by(number_words(docs, held_out, chunk_words), "chunk", "language_model")
    tokens = chunks.agg(F.coalesce(F.sum("taught"), F.lit(0))).first()[0]
    vocabulary = 0
    for question in QUESTIONS:
        answers = ask_parts(chunks, question, tokens, vocabulary, part_words)
        if question == "words":
            vocabulary = answers.agg(F.coalesce(F.sum("n_keys"), F.lit(0))).first()[0]
        chunks = chunks.join(answers.drop("n_keys"), "chunk", "left")

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                chunk = ChunkSequences(row.to_pylist()[0], tokens, vocabulary)
                sizes, ids = row["sizes"].flatten().to_numpy(), chunk.ids
                starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
                base = np.add.reduceat(np.log10(chunk.single)[ids], starts)
                extra = np.add.reduceat(chunk.extra(), starts)
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"].flatten(), pc.invert(row["learned"].flatten()), pa.array(sizes.astype(np.int64)),
                     pa.array(np.add.reduceat((chunk.totals > 0)[ids].astype(np.int64), starts)),
                     pa.array(np.full(len(sizes), tokens, np.int64)), pa.array(base), pa.array(base + extra)],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return chunks.mapInArrow(run, SCORE_DDL)
