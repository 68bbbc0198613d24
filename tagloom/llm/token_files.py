"""Token ids of documents as Parquet files that can be read selectively.

One row per document in ascending ``doc_id`` order: its id, the file it is in,
the tokens before it in that file, its token count and its ids.  Ids are
dictionary-encoded, the sorted counters are delta-encoded, and small pages with
a page index let a reader fetch the counters alone, or the ids of a few
documents, without reading the rest.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from .encoding import ENCODED_CHARS, text_encoder
from .rows import id_and_text, slices

FILE_DDL = "doc_id bigint, shard int, before bigint, n_tokens bigint, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = None,
                      row_group_bytes: int = 32 << 20, page_bytes: int = 128 << 10) -> None:
    """Encode every text and write the ids to ``path``.

    ``end_id`` is appended to each document.  Documents are range-partitioned
    and sorted by ``doc_id``, nulls first; rows that share a ``doc_id`` stay
    next to each other.  A null or empty text gives no ids but ``end_id``.
    """
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def encode(batches):
        encoder, shard, before = text_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for part, texts in slices(batches, size=ENCODED_CHARS):
            ids = [x + end for x in encoder.encode(texts)]
            counts = np.array([len(x) // 4 for x in ids], np.int64)
            ends = np.concatenate([[0], np.cumsum(counts)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                             pa.array(np.frombuffer(b"".join(ids), "<i4"), pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(np.full(len(ids), shard, np.int32)), pa.array(before + ends[:-1]),
                 pa.array(counts), lists], names=["doc_id", "shard", "before", "n_tokens", "ids"])
            before += int(ends[-1])

    ordered = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ordered.mapInArrow(encode, FILE_DDL).write
     .option("compression", "zstd")
     .option("parquet.writer.version", "v2")
     .option("parquet.block.size", row_group_bytes)
     .option("parquet.page.size", page_bytes)
     .option("parquet.enable.dictionary", "true")
     .option("parquet.enable.dictionary#doc_id", "false")
     .option("parquet.enable.dictionary#before", "false")
     .parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The files' rows.  Select the columns and filter on ``doc_id`` to read only those parts."""
    return spark.read.schema(FILE_DDL).parquet(path)


def document_starts(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``n_tokens``,
    read without touching the ids."""
    return _with_start(files.select("doc_id", "shard", "before", "n_tokens"), files)


def token_digests(files: DataFrame) -> DataFrame:
    """``document_starts`` with the CRC-32 of each document's ids as little-endian
    unsigned 32-bit integers, read from the files."""
    def digest(batches):
        for batch in batches:
            lists = batch["ids"]
            ids, ends = lists.values.to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_numpy()
            crc = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["shard"], batch["before"], batch["n_tokens"],
                                              pa.array(crc, pa.int64())],
                                             names=["doc_id", "shard", "before", "n_tokens", "ids_crc32"])

    return _with_start(files.mapInArrow(
        digest, "doc_id bigint, shard int, before bigint, n_tokens bigint, ids_crc32 bigint"), files)


def _with_start(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Add the tokens of earlier files: a table of one row per file, so small enough to send to every task."""
    from pyspark.sql import Window
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    rest = [c for c in rows.columns if c not in ("doc_id", "shard", "before")]
    return rows.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("earlier") + F.col("before")).alias("start"), *rest)
