"""Quality rules for documents: fixed limits on repetition and length, then a
forest of boosted trees over document statistics.

More flagged words, symbols, repeated windows or repeated lines never make a
document look better: the score is monotonic in these.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .boosted_trees import Forest, fit_forest
from .rows import id_and_text, slices
from .text_stats import COUNTS, SHARES, document_stats, flagged_beginnings, labelled_sample

#: Labelled documents that the trees are fitted on, at most (about).
FIT_ROWS = 20_000
RISING = tuple(map(SHARES.index, ("flagged", "symbols", "repeats", "dup_lines")))


@dataclass(frozen=True)
class QualityModel:
    forest: Forest
    flags: frozenset[bytes]
    reject_above: float = 0.5

    def judge(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts, whether the fixed limits fail, and the probability that a document is unwanted."""
        stats = [document_stats(t, self.flags) for t in texts]
        counts = np.array([c for c, _ in stats], np.int64).reshape(-1, len(COUNTS))
        n_words, repeats = counts[:, 0], counts[:, 4]
        failed = (n_words < 50) | (100 * repeats > 50 * n_words)
        return counts, failed, self.forest.score(np.array([s for _, s in stats]).reshape(-1, len(SHARES)))


def fit_quality_model(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> QualityModel:
    """Fit on about ``rows`` labelled documents.  Without labels of both kinds every document gets the same score."""
    sample = labelled_sample(docs, labels, rows)
    flags = flagged_beginnings(sample)

    def stats(batches):
        for part, texts in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part["bad"], pa.array([document_stats(t, flags)[1] for t in texts], pa.list_(pa.float64()))],
                names=["bad", "stats"])

    fitted = sample.mapInArrow(stats, "bad int, stats array<double>").toArrow().to_pandas()
    x = np.array(fitted["stats"].tolist()).reshape(-1, len(SHARES))
    order = np.lexsort(x.T)  # the same forest whatever order the rows come in
    return QualityModel(fit_forest(x[order], fitted["bad"].to_numpy(float)[order], RISING), flags)


def judge_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Per document the counts, ``base_failed``, ``unwanted`` (probability) and ``kept``.  A null text has no words and fails."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches):
        for part, texts in slices(batches):
            counts, failed, unwanted = sent.value.judge(texts)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], *map(pa.array, counts.T), pa.array(failed), pa.array(unwanted),
                 pa.array(~failed & (unwanted <= sent.value.reject_above))],
                names=["doc_id", *COUNTS, "base_failed", "unwanted", "kept"])

    return id_and_text(docs).mapInArrow(judge, "doc_id bigint, " + ", ".join(f"{c} bigint" for c in COUNTS)
                                        + ", base_failed boolean, unwanted double, kept boolean")


def kept_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def passes(texts: pd.Series) -> pd.Series:
        _, failed, unwanted = sent.value.judge(texts.tolist())
        return pd.Series(~failed & (unwanted <= sent.value.reject_above))

    return docs.filter(passes(F.coalesce(F.col("text"), F.lit(""))))
