"""Removal of repeated strings against a table of all windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from tagloom.llm import repeated_passages as rp


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        rest = bytes(c for c, g in zip(d, gone) if not g)
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        yield len(d), sum(gone), runs, hashlib.sha256(rest).hexdigest()


@pytest.mark.parametrize("length, core", [(20, 8), (200, None)])
def test_removal_matches_all_windows(spark, odd_texts, no_docs, length, core):
    rng = random.Random(length)
    alphabet = "abcdefgh é漢"
    pool = ["".join(rng.choices(alphabet, k=rng.randint(length // 2, 3 * length))) for _ in range(12)]
    texts = [t for t in odd_texts if len(t or "") < 9000] + ["ab" * length, "a" * (length + 1), "a" * length]
    for _ in range(60):
        parts = [rng.choice(pool) if rng.random() < 0.4 else "".join(rng.choices(alphabet, k=rng.randint(0, length)))
                 for _ in range(rng.randint(1, 6))]
        text = list("".join(parts))
        for _ in range(rng.choice([0, 0, 1, 3])):
            text[rng.randrange(len(text))] = "X" if text else ""
        texts.append("".join(text)) if text else None
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
             for r in rp.remove_repeats(docs, length, core).collect()}
    assert found == dict(enumerate(plain(texts, length)))
    assert rp.remove_repeats(no_docs, length, core).count() == 0


def test_repeated_rows_are_copies(spark):
    text = "x1y2" * 3 + "only once"
    docs = spark.createDataFrame([(1, text), (1, text), (None, "short"), (None, None)], "doc_id bigint, text string")
    found = sorted((r.n_bytes, r.n_removed, r.doc_id) for r in rp.remove_repeats(docs, 10, 4).collect() if r.doc_id)
    assert found == [(21, 21, 1), (21, 21, 1)]
