"""Quality rules and the weakly labelled classifier on made-up documents."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from tagloom.llm import boosted_trees, quality_rules, text_stats, weak_labels


def test_repeated_words_match_a_plain_count():
    rng = random.Random(1)
    for _ in range(300):
        words = [w.encode() for w in rng.choices("abc", k=rng.randint(0, 12))]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        assert text_stats.repeated_words(words) == len(covered)


def test_counts_of_odd_texts():
    assert text_stats.document_stats("")[0] == [0, 0, 0, 0, 0]
    assert text_stats.document_stats("é# a\n\né# a\n \n|x|\x1cy")[0] == [5, 11, 4, 1, 0]


def test_forest_learns_and_stays_monotonic():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 3))
    y = ((x[:, 0] + np.abs(x[:, 1]) + rng.normal(scale=0.3, size=3000)) > 1).astype(float)
    forest = boosted_trees.fit_forest(x[:2000], y[:2000], rising=(0,))
    assert ((forest.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.9
    line = np.repeat(x[:50], 40, axis=0)
    line[:, 0] = np.tile(np.linspace(-3, 3, 40), 50)
    assert (np.diff(forest.score(line).reshape(50, 40), axis=1) >= -1e-12).all()


def made_up(spark):
    """Plain texts, texts with an invented insult, and symbol noise; every second one is labelled."""
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(600):
        words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 9))) for _ in range(120)]
        kind = i % 6
        if kind == 1:
            for _ in range(5):
                words[rng.randrange(120)] = "grumblewort" + rng.choice(["", "s", "ed"])
        if kind == 2:
            words = [w + "###$$" for w in words]
        rows.append((i, " ".join(words)))
        if rng.random() < 0.5:
            labels.append((i, int(kind != 2), int(kind == 1)))
    return (spark.createDataFrame(rows, "doc_id bigint, text string"),
            spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))


def test_both_classifiers_reject_unwanted_documents(spark, odd_docs, odd_texts, no_docs):
    docs, labels = made_up(spark)
    model, scorer = quality_rules.fit_quality_model(docs, labels), weak_labels.fit_scorer(docs, labels)
    for result in (quality_rules.judge_documents(docs, model), weak_labels.score_documents(docs, scorer)):
        assert sum(r.kept == (r.doc_id % 6 not in (1, 2)) for r in result.collect()) > 0.97 * 600
    for result in (quality_rules.judge_documents(odd_docs, model), weak_labels.score_documents(odd_docs, scorer)):
        assert result.count() == len(odd_texts)
    kept = {r.doc_id for r in quality_rules.judge_documents(docs, model).filter("kept").collect()}
    assert {r.doc_id for r in quality_rules.kept_documents(docs, model).collect()} == kept
    assert quality_rules.judge_documents(no_docs, model).count() == 0
    assert weak_labels.score_documents(no_docs, scorer).count() == 0


def test_fitting_without_labels_or_documents(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert quality_rules.judge_documents(odd_docs, quality_rules.fit_quality_model(no_docs, none)).count() > 0
    assert weak_labels.score_documents(odd_docs, weak_labels.fit_scorer(no_docs, none)).count() > 0


def test_agreement_reveals_a_poor_labeller():
    rng = np.random.default_rng(5)
    truth = rng.random(5000) < 0.3
    rates = [(0.8, 0.05), (0.7, 0.05), (0.75, 0.1), (0.5, 0.5)]
    ballots = np.stack([rng.random(5000) < np.where(truth, hit, alarm) for hit, alarm in rates], axis=1).astype(float)
    posterior, hits, alarms = weak_labels.estimate_labels(ballots)
    assert ((posterior > 0.5) == truth).mean() > 0.93
    assert hits[0] / alarms[0] > 5 > 1.5 > hits[3] / alarms[3]
