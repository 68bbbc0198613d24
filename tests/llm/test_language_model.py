"""The language model against plain counting, and on held-out text."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tagloom.llm import language_model as lm


def words(text):
    return [w.lower() for w in (text or "").encode().split()] + [lm.END]


def unigram_rows(texts):
    learned = Counter(w for i, t in enumerate(texts) if not lm.held_out_seventh(i) for w in words(t))
    n, v = sum(learned.values()), len(learned)
    return {i: (lm.held_out_seventh(i), len(words(t)), sum(w in learned for w in words(t)), n,
                sum(math.log10((learned[w] + 1) / (n + v + 1)) for w in words(t))) for i, t in enumerate(texts)}


def test_unigram_part_matches_plain_counts(spark, odd_docs, odd_texts, no_docs):
    want = unigram_rows(odd_texts)
    for chunk_words in (1 << 20, 50):
        rows = lm.score_documents(odd_docs, chunk_words=chunk_words).collect()
        assert len(rows) == len(odd_texts)
        for r in rows:
            assert tuple(r)[1:5] == want[r.doc_id][:4]
            assert r.base_score == pytest.approx(want[r.doc_id][4], rel=1e-12)
    assert lm.score_documents(no_docs).count() == 0


def test_probabilities_after_every_history_add_up_to_one():
    unigrams, sequences = [50, 30, 20], {(0, 1): 20, (1, 2): 10, (0, 0): 5, (0, 1, 2): 8, (0, 0, 1): 3}
    model = lm.build_automaton(unigrams, 140, 10, sequences)
    single = [(n + 1) / 151 for n in unigrams]
    for history in ([], [0], [1], [2], [0, 1], [0, 0], [1, 2], [2, 0]):
        before = model.extra(history)
        known = sum(p * 10 ** (model.extra(history + [w]) - before) for w, p in enumerate(single))
        other = (1 - sum(single)) * 10 ** (model.extra(history + [-1]) - before)
        assert known + other == pytest.approx(1)


def test_histories_improve_held_out_text(spark):
    rng = random.Random(4)
    follow = {w: rng.choices("abcdefgh", k=2) for w in "abcdefgh"}

    def text():
        out = ["a"]
        for _ in range(60):
            out.append(rng.choice(follow[out[-1]]))
        return " ".join(out)

    docs = spark.createDataFrame([(i, text()) for i in range(200)], "doc_id bigint, text string")
    rows = [r for r in lm.score_documents(docs).collect() if r.held_out]
    assert len(rows) > 10 and sum(r.score for r in rows) > 0.6 * sum(r.base_score for r in rows)


def test_every_recurring_sequence_counts_in_any_chunk(spark):
    """Rare words among many frequent ones, scored as by one automaton of the whole corpus."""
    rng = random.Random(6)
    texts = [" ".join(rng.choices("abcdefgh", k=400) + ["rare", f"pair{i % 40}", f"end{i % 40}"]) for i in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    learned = [words(t)[:-1] for i, t in enumerate(texts) if not lm.held_out_seventh(i)]
    counts = Counter(w for t in learned for w in t)
    place = {w: i for i, w in enumerate(counts)}
    found = Counter(tuple(place[w] for w in t[i:i + n]) for t in learned for n in (2, 3) for i in range(len(t) - n + 1))
    model = lm.build_automaton(list(counts.values()), sum(counts.values()) + len(learned), len(counts) + 1,
                               {s: n for s, n in found.items() if n >= 2})
    for r in lm.score_documents(docs, chunk_words=5000, part_words=9000).collect():
        want = model.extra([place.get(w, -1) for w in words(texts[r.doc_id])])
        assert r.score - r.base_score == pytest.approx(want, abs=1e-6)


def test_screening_takes_few_bytes_and_misses_no_key():
    """A sequence that does not recur costs the exchange a third of a full hash with its count."""
    rng = np.random.default_rng(5)
    keys = np.unique(rng.integers(0, 1 << 64, 200_000, np.uint64))
    counts = rng.integers(0, 5, len(keys))
    packed = lm.pack_counts(keys, counts)
    short, least = lm.unpack_counts(packed)
    assert (short == keys >> np.uint64(24)).all() and (least == np.minimum(counts, lm.LEAST_COUNT)).all()
    assert len(zlib.compress(packed)) < 12 * len(keys) / 3


def test_texts_are_not_exchanged_again_for_each_question(spark):
    """Answers meet their chunk in its bucket: no exchange is left in the plan of the scores."""
    docs = spark.createDataFrame([(i, f"one two three {i % 9}") for i in range(60)], "doc_id bigint, text string")
    plan = lm.score_documents(docs, chunk_words=50)._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "Exchange hashpartitioning" not in plan
