"""Benchmark search against a comparison of every window."""

from __future__ import annotations

import random
import re

from tagloom.llm import decontamination


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def every_window(text, items, size):
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        n = min(size, len(w))
        for a in range(len(w) - n + 1 if n else 0):
            for b in range(len(doc) - n + 1):
                if doc[b:b + n] == w[a:a + n]:
                    hit.update(range(b, b + n))
                    found.add(item)
    return len(doc), len(hit), sorted(str(i) for i in found if i is not None)


def test_search_finds_every_window(spark, odd_texts):
    rng = random.Random(2)
    vocabulary = ["a", "b", "É", "c1", "d"]
    items = [(i, " ".join(rng.choices(vocabulary, k=n))) for i, n in enumerate([0, 1, 3, 4, 6, 9, 12])]
    items = [(i, "only" if i == 1 else t) for i, t in items] + [(7, None), (None, "a b c1 d a"), (8, "a b c1 d a b"),
                                                                        (None, "an item without id")]
    texts = odd_texts + ["; ".join(rng.choices(vocabulary, k=rng.randint(0, 80))) for _ in range(60)] + ["ONLY this", "here is an item without id"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    want = {i: every_window(t, items, 4) for i, t in enumerate(texts)}
    for table_bytes in (1 << 20, 10):  # one search table, and one for almost every item
        found = decontamination.find_benchmark(docs, benchmark, 4, table_bytes).collect()
        assert {r.doc_id: (r.n_words, sum(b - a for a, b in r.spans), list(r["items"])) for r in found} == want
    kept = decontamination.without_contaminated(docs, benchmark, 4)
    assert {r.doc_id for r in kept.collect()} == {i for i, w in want.items() if not w[1]}


def test_empty_tables(spark, odd_docs, no_docs):
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert decontamination.without_contaminated(odd_docs, benchmark).count() == odd_docs.count()
    found = decontamination.contamination(decontamination.find_benchmark(odd_docs, benchmark))
    assert found.filter("contaminated").count() == 0 and found.count() == odd_docs.count()
    assert decontamination.find_benchmark(no_docs, benchmark).count() == 0
