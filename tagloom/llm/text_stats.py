"""Statistics of single documents, and word beginnings that mark unwanted ones."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .rows import id_and_text, slices, staged

#: What ``document_stats`` returns, in order.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = ("flagged", "symbols", "repeats", "dup_lines", "capitals", "shouts", "bars", "word_length", "length", "distinct")
_SYMBOLS, _SPACES = "#*$%&|<>", " \t\n\x0b\x0c\r"


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = end = 0
    for i, window in enumerate(windows):
        if window in often:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def document_stats(text: str, flags: frozenset[bytes] = frozenset()) -> tuple[list[int], list[float]]:
    """The ``COUNTS`` and ``SHARES`` of one text; ``flags`` are word beginnings of four letters or more."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    n = len(words)
    chars = len(text) - sum(map(text.count, _SPACES))
    symbols = sum(map(text.count, _SYMBOLS))
    lines = [x for x in text.split("\n") if x.strip(_SPACES)]
    dup_lines = len(lines) - len(set(lines))
    repeats = repeated_words(words)
    lower = set(raw.lower().split())
    flagged = sum(1 for w in lower if w[:4] in flags or w[:5] in flags or w[:6] in flags) if flags else 0
    capitals = len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    per_word, per_char = max(n, 1), max(chars, 1)
    return ([n, chars, symbols, dup_lines, repeats],
            [float(flagged), symbols / per_char, repeats / per_word, dup_lines / max(len(lines), 1), capitals / per_char,
             text.count("!") / per_word, text.count("|") / per_word, chars / per_word, float(min(n, 2000)),
             len(lower) / per_word])


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` labelled documents at most, chosen by a hash of their id:
    ``doc_id``, ``text`` and ``bad`` (1 for low quality or toxic, else 0) and ``toxic``."""
    known = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("quality", F.lit(1)).alias("quality"),
                          F.coalesce("toxic", F.lit(0)).alias("toxic")).dropDuplicates(["doc_id"])
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))
    # The ids are as few as the sample's rows, so the texts of all documents stay where they are.
    return staged(id_and_text(docs).join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "text", ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int").alias("bad"),
        F.col("toxic").cast("int").alias("toxic")), "labelled_sample")


def flagged_beginnings(sample: DataFrame, ratio: float = 25.0, least: int = 4, most: int = 2000) -> frozenset[bytes]:
    """Beginnings of words (4 to 6 letters) that stand in toxic documents at least
    ``ratio`` times as often as in others; at most ``most``, the commonest first."""
    def count(batches):
        seen: dict[bytes, list[int]] = {}
        for part, texts in slices(batches):
            for text, toxic in zip(texts, part["toxic"].to_pylist()):
                words = set(text.encode("utf-8", "surrogatepass").lower().split())
                for start in {w[:n] for w in words for n in (4, 5, 6)}:
                    seen.setdefault(start, [0, 0])[toxic] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen, pa.binary()), pa.array([n for n, _ in seen.values()], pa.int64()),
             pa.array([n for _, n in seen.values()], pa.int64())], names=["start", "fine", "toxic"])

    totals = sample.agg(F.sum("toxic"), F.count("*")).first()
    toxic, fine = totals[0] or 0, totals[1] - (totals[0] or 0)
    if not toxic or not fine:
        return frozenset()
    found = sample.mapInArrow(count, "start binary, fine bigint, toxic bigint").groupBy("start").agg(
        F.sum("fine").alias("fine"), F.sum("toxic").alias("toxic"))
    lift = (F.col("toxic") / toxic) / ((F.col("fine") + 0.5) / fine)
    rows = found.filter((F.length("start") > 3) & (F.col("toxic") >= max(least, toxic // 200)) & (lift >= ratio)).orderBy(
        F.desc("toxic"), "start").limit(most).collect()
    return frozenset(bytes(r.start) for r in rows)
