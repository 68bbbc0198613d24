"""A quality classifier trained without trusting any single rule.

Several rough labellers vote on documents.  They overlap, so
expectation-maximisation can tell from their agreement how often each is right,
and gives every document a probability of being unwanted.  These posterior
labels train a linear scorer over hashed beginnings of words and document
statistics, which then scores all documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .rows import id_and_text, slices
from .text_stats import SHARES, document_stats, flagged_beginnings, labelled_sample

#: Documents that the labellers' accuracies and the scorer are fitted on, at most (about).
FIT_ROWS = 12_000
BUCKETS = 1 << 16
#: Each labeller votes "unwanted" where a statistic is above a limit.
LABELLERS = (("flagged", 0.5), ("flagged", 1.5), ("flagged", 2.5), ("symbols", 0.02), ("symbols", 0.06), ("bars", 0.2),
             ("capitals", 0.3), ("shouts", 0.1), ("shouts", 0.3), ("repeats", 0.2), ("repeats", 0.4), ("dup_lines", 0.2),
             ("distinct", -0.35))


def votes(stats: np.ndarray) -> np.ndarray:
    """One row per document, one column per labeller; a negative limit asks for a value below it."""
    return np.stack([stats[:, SHARES.index(s)] > t if t > 0 else stats[:, SHARES.index(s)] < -t for s, t in LABELLERS],
                    axis=1).astype(float)


def estimate_labels(ballots: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expectation-maximisation over two classes: the posterior per document, and per
    labeller how often it fires on unwanted and on other documents.  It starts
    from documents with two or more votes as unwanted."""
    posterior = np.clip(ballots.sum(axis=1) / 2, 0.02, 0.98)
    for _ in range(rounds):
        prior = np.clip(posterior.mean(), 0.01, 0.99) if len(posterior) else 0.5
        hits = (posterior @ ballots + 0.1) / (posterior.sum() + 1)
        alarms = np.minimum(((1 - posterior) @ ballots + 0.1) / ((1 - posterior).sum() + 10), hits * 0.9)
        odds = np.log(prior / (1 - prior)) + ballots @ np.log(hits / alarms) + (1 - ballots) @ np.log(
            (1 - hits) / (1 - alarms))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior, hits, alarms


def hashed_features(text: str, known: dict[bytes, int]) -> list[int]:
    """Buckets of the beginnings (four and five letters) of a text's words, each once."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    starts = {w[:4] for w in words} | {w[:5] for w in words}
    if len(known) > 500_000:
        known.clear()
    for s in starts.difference(known):
        known[s] = crc32(s) % BUCKETS
    return list({known[s] for s in starts})


@dataclass(frozen=True)
class LinearScorer:
    weights: np.ndarray
    stats_weights: np.ndarray
    bias: float
    flags: frozenset[bytes]
    hits: np.ndarray
    alarms: np.ndarray

    def score(self, buckets: list[int], ballot: np.ndarray) -> float:
        z = self.weights[buckets].sum() + ballot @ self.stats_weights + self.bias
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def train_scorer(buckets: list[list[int]], ballots: np.ndarray, target: np.ndarray, rounds: int = 60,
                 rate: float = 0.3) -> tuple[np.ndarray, np.ndarray, float]:
    """Logistic regression on soft labels by adaptive gradient steps over all rows."""
    rows = np.repeat(np.arange(len(buckets)), [len(b) for b in buckets])
    columns = np.concatenate([np.array(b, np.int64) for b in buckets]) if len(rows) else np.zeros(0, np.int64)
    w, v, b = np.zeros(BUCKETS), np.zeros(ballots.shape[1]), 0.0
    gw, gv, gb = np.full(BUCKETS, 1e-3), np.full(ballots.shape[1], 1e-3), 1e-3
    n = max(1, len(target))
    for _ in range(rounds):
        z = np.bincount(rows, w[columns], len(buckets)) + ballots @ v + b
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - target) / n
        dw, dv, db = np.bincount(columns, error[rows], BUCKETS) + 1e-5 * w, error @ ballots, error.sum()
        gw, gv, gb = gw + dw * dw, gv + dv * dv, gb + db * db
        w, v, b = w - rate * dw / np.sqrt(gw), v - rate * dv / np.sqrt(gv), b - rate * db / np.sqrt(gb)
    return w, v, float(b)


def fit_scorer(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> LinearScorer:
    """Fit on about ``rows`` documents.  Labels serve only to find the flagged
    beginnings of words; the labels that train the scorer are the posteriors."""
    flags = flagged_beginnings(labelled_sample(docs, labels, rows))
    texts = id_and_text(docs)
    share = min(1.0, rows / max(1, docs.count()))
    chosen = texts.filter(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))

    def features(batches):
        known: dict[bytes, int] = {}
        for _, part in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([document_stats(t, flags)[1] for t in part], pa.list_(pa.float64())),
                 pa.array([sorted(hashed_features(t, known)) for t in part], pa.list_(pa.int32()))],
                names=["stats", "buckets"])

    fitted = chosen.mapInArrow(features, "stats array<double>, buckets array<int>").toArrow().to_pandas()
    ballots = votes(np.array(fitted["stats"].tolist()).reshape(-1, len(SHARES)))
    posterior, hits, alarms = estimate_labels(ballots)
    return LinearScorer(*train_scorer(fitted["buckets"].tolist(), ballots, posterior), flags, hits, alarms)


def score_documents(docs: DataFrame, scorer: LinearScorer, reject_above: float = 0.5) -> DataFrame:
    """``doc_id``, ``n_votes``, ``score`` (how likely the document is unwanted) and ``kept``."""
    sent = docs.sparkSession.sparkContext.broadcast(scorer)

    def score(batches):
        known: dict[bytes, int] = {}
        for part, texts in slices(batches):
            ballots = votes(np.array([document_stats(t, sent.value.flags)[1] for t in texts]))
            scores = np.array([sent.value.score(hashed_features(t, known), b) for t, b in zip(texts, ballots)])
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(ballots.sum(axis=1).astype(np.int64)), pa.array(scores),
                 pa.array(scores <= reject_above)], names=["doc_id", "n_votes", "score", "kept"])

    return id_and_text(docs).mapInArrow(score, "doc_id bigint, n_votes bigint, score double, kept boolean")
