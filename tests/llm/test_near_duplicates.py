"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tagloom.llm import near_duplicates as nd
from tagloom.llm.components import connected_components


def multiset(text):
    w = nd.plain_words(text or "")
    n = min(5, len(w))
    return Counter(tuple(w[i:i + n]) for i in range(len(w) - n + 1)) if n else Counter()


def jaccard(a, b):
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def groups_of(links, nodes):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**63, 400).astype(np.uint64)
    a, b = rng.integers(0, 40, 400), rng.integers(0, 40, 400)
    b[:300] = a[:300]
    pair = [(keys[w > 0], w[w > 0]) for w in (a, b)]
    times = nd.signatures(pair, 4000)
    assert (times[0] == times[1]).mean() == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.03)
    assert (nd.signatures([pair[1]], 4000)[0] == times[1]).all()


def test_groups_match_all_pairs(spark, odd_docs, odd_texts, no_docs):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(2000)]
    texts = list(odd_texts)
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(60, 300))
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 30])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    sets = [multiset(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if sets[i] and jaccard(sets[i], sets[j]) >= 0.8]
    want = groups_of(links, range(len(texts)))
    assert dict(map(tuple, nd.group_near_duplicates(docs).collect())) == want
    assert {r.doc_id for r in nd.one_of_each_group(docs).collect()} == {i for i, g in want.items() if i == g}
    assert nd.one_of_each_group(odd_docs).columns == odd_docs.columns
    assert nd.group_near_duplicates(no_docs).count() == 0


def edited_copies(count):
    """An original and copies, each about 0.84 similar to it but only 0.72 to each other."""
    rng = random.Random(3)
    base = [f"w{i}" for i in range(300)]
    texts = [" ".join(base)]
    for k in range(count):
        copy = list(base)
        for part in range(5):
            copy[part * 60 + rng.randrange(5, 55)] = f"edit{k}x{part}"
        texts.append(" ".join(copy))
    return texts


def test_separately_edited_copies_stay_with_their_original(spark):
    docs = spark.createDataFrame(list(enumerate(edited_copies(1000))), "doc_id bigint, text string")
    assert {r.group_id for r in nd.group_near_duplicates(docs).collect()} == {0}


def test_every_pair_in_a_bucket_is_compared(spark):
    texts = edited_copies(60) + [t.replace("w", "v") for t in edited_copies(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    one_bucket = spark.range(len(texts)).selectExpr("0L AS bucket", "id AS node", "1L AS load", f"{len(texts)}L AS size")
    sets = [multiset(t) for t in texts]
    want = groups_of([(i, j) for i in range(len(texts)) for j in range(i) if jaccard(sets[i], sets[j]) >= 0.8], range(len(texts)))
    for known in ([], [(i, 1) for i in range(2, 40)]):
        roots = spark.createDataFrame(known, "node bigint, root bigint")
        links = nd.links_between_groups(one_bucket, roots, docs, 0.8, cell=8).collect()
        assert groups_of([*links, *known], range(len(texts))) == want


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (200, 201), (201, 200)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    want = {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 30)} | {201: 200}
    assert dict(map(tuple, found.collect())) == want
