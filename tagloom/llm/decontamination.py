"""Finding benchmark passages in documents by Wu-Manber search over words.

All windows of a benchmark item have the same number of words.  For every pair
of words that occurs in a window, a shift table says how far the pair stands
from the window's end; a pair in no window lets the search skip almost a whole
window at once.  Where a pair ends some window, the windows in its bucket are
compared with the text word by word.
"""

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .rows import id_and_text, plain_words, slices

#: Benchmark text that one search table may hold; more items are searched for in further passes.
TABLE_BYTES = 32 << 20


class WindowSearch:
    """Search tables for windows of ``length`` words."""

    def __init__(self, length: int):
        self.length, self.block = length, min(2, length)
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = defaultdict(dict)

    def add(self, window: tuple[bytes, ...], item: str | None) -> None:
        for end in range(self.block, self.length + 1):
            pair = window[end - self.block:end]
            self.shifts[pair] = min(self.shifts.get(pair, self.length), self.length - end)
        items = self.buckets[window[-self.block:]].setdefault(window, set())
        if item is not None:
            items.add(item)

    def ends(self, words: list[bytes]):
        """The end of every occurrence, in order, with the ids of the items that have the window."""
        end, skip, shift_of = self.length, self.length - self.block + 1, self.shifts.get
        while end <= len(words):
            pair = tuple(words[end - self.block:end])
            shift = shift_of(pair, skip)
            if not shift:
                items = self.buckets[pair].get(tuple(words[end - self.length:end]))
                if items is not None:
                    yield end, items
                shift = 1
            end += shift


def searches(items: list[tuple[str | None, str]], window: int) -> list[WindowSearch]:
    """One search for all items of at least ``window`` words and one for each shorter length."""
    by_length: dict[int, WindowSearch] = {}
    for item, text in items:
        words = plain_words(text)
        length = min(window, len(words))
        if length:
            search = by_length.setdefault(length, WindowSearch(length))
            for start in range(len(words) - length + 1):
                search.add(tuple(words[start:start + length]), item)
    return list(by_length.values())


def merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([start, end])
    return out


def matches(words: list[bytes], tables: list[WindowSearch]) -> tuple[list[tuple[int, int]], set[str]]:
    """The word range of every occurrence, and the items found."""
    spans, items = [], set()
    for table in tables:
        for end, names in table.ends(words):
            spans.append((end - table.length, end))
            items |= names
    return spans, items


def item_blocks(benchmark: DataFrame, table_bytes: int = TABLE_BYTES) -> list[list[tuple[str | None, str]]]:
    """The benchmark in blocks of at most ``table_bytes`` of text (a longer item stands alone)."""
    blocks: list[list[tuple[str | None, str]]] = [[]]
    size = 0
    rows = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").alias("text")).filter(
        "text IS NOT NULL")
    for item, text in rows.toLocalIterator():
        if size and size + len(text) > table_bytes:
            blocks.append([])
            size = 0
        blocks[-1].append((item, text))
        size += len(text)
    return blocks


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                   table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Per document: ``n_words``, ``spans`` (word ranges inside any occurrence of
    a benchmark window, merged) and ``items`` (sorted ids of the items found).

    An item of fewer than ``window`` words is one window; items without words
    match nothing, and those without an id are in ``spans`` only.  A benchmark beyond ``table_bytes`` is searched for in
    blocks, one after another within the same tasks, so memory stays bounded.
    """
    blocks = [docs.sparkSession.sparkContext.broadcast(b) for b in item_blocks(benchmark, table_bytes)]

    def search(batches):
        only = searches(blocks[0].value, window) if len(blocks) == 1 else None
        for part, texts in slices(batches):
            words = [plain_words(t) for t in texts]
            spans, items = [[] for _ in words], [set() for _ in words]
            for block in blocks:
                tables = only if only is not None else searches(block.value, window)
                for k, w in enumerate(words):
                    more, names = matches(w, tables)
                    spans[k] += more
                    items[k] |= names
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(map(len, words), pa.int64()),
                 pa.array(map(merged, spans), pa.list_(pa.list_(pa.int32()))),
                 pa.array(map(sorted, items), pa.list_(pa.string()))],
                names=["doc_id", "n_words", "spans", "items"])

    return id_and_text(docs).mapInArrow(
        search, "doc_id bigint, n_words bigint, spans array<array<int>>, items array<string>")


def contamination(found: DataFrame) -> DataFrame:
    """Counts and a digest of what ``find_benchmark`` returns."""
    return found.select(
        "doc_id", "n_words",
        F.expr("aggregate(spans, 0L, (n, s) -> n + s[1] - s[0])").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text has no benchmark
    window.  Rows with a null text stay."""
    kept = docs
    for block in item_blocks(benchmark):
        sent = docs.sparkSession.sparkContext.broadcast(block)
        kept = kept.filter(_clean(sent, window)(F.coalesce(F.col("text"), F.lit(""))))
    return kept


def _clean(block, window: int):
    @F.pandas_udf("boolean")
    def clean(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tables = searches(block.value, window)
        for texts in series:
            yield pd.Series([not any(True for table in tables for _ in table.ends(plain_words(t))) for t in texts],
                            dtype=bool)
    return clean
