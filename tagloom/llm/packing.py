"""Packing documents into training sequences of a fixed length.

Sum-of-squares packing keeps, for every possible gap, the number of open
sequences that have it.  A document goes where the sum of the squares of these
numbers becomes smallest.  That keeps the gaps varied, so that later documents
find one that they fill exactly.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .encoding import ENCODED_CHARS, text_encoder
from .rows import id_and_text, slices, staged

#: Pieces that one task packs together.
GROUP_PIECES = 16_384

PIECE_DDL = "doc_id bigint, row bigint, piece int, start bigint, length bigint, ids array<int>"


def encode_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int | None = None) -> DataFrame:
    """Encode every text and cut what is longer than ``capacity`` into pieces of
    that length, the last one shorter.  ``row`` numbers the input rows within
    one computation, so stage the result before using it twice.  A document
    without ids gives no piece."""
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def encode(batches):
        encoder = text_encoder(tokenizer)
        for part, texts in slices(batches, size=ENCODED_CHARS):
            ids = [x + end for x in encoder.encode(texts)]
            cuts = [(k, n, a, min(capacity, len(x) // 4 - a)) for k, x in enumerate(ids)
                    for n, a in enumerate(range(0, len(x) // 4, capacity))]
            k, n, start, length = (np.array(c, np.int64) for c in (zip(*cuts) if cuts else [()] * 4))
            ends = np.concatenate([[0], np.cumsum(length)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                             pa.array(np.frombuffer(b"".join(ids), "<i4"), pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].take(pa.array(k)), part["row"].take(pa.array(k)), pa.array(n.astype(np.int32)),
                 pa.array(start), pa.array(length), lists],
                names=["doc_id", "row", "piece", "start", "length", "ids"])

    rows = id_and_text(docs).withColumn("row", F.monotonically_increasing_id())
    return rows.mapInArrow(encode, PIECE_DDL)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, placed in the given order."""
    count = np.zeros(capacity + 1, np.int64)
    open_with: list[list[int]] = [[] for _ in range(capacity + 1)]
    used: list[int] = []
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i, size in enumerate(lengths.tolist()):
        # Moving a sequence from gap g to g - size changes the sum by 2 * (count[g - size] - count[g] + 1).
        # Gap 0 is not counted, and a new sequence takes nothing away.
        gain = 2 * (count[:capacity + 1 - size] - count[size:] + 1)
        gain[0] = 1 - 2 * count[size]
        gain[count[size:] == 0] = np.iinfo(np.int64).max
        best = int(gain.argmin())
        fresh = 2 * count[capacity - size] + 1
        if gain[best] <= fresh and count[best + size]:
            gap = best + size
            target = open_with[gap].pop()
            count[gap] -= 1
        else:
            gap, target = capacity, len(used)
            used.append(0)
        sequence[i], offset[i] = target, used[target]
        used[target] += size
        if gap > size:
            open_with[gap - size].append(target)
            count[gap - size] += 1
    return sequence, offset


def place_pieces(pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``sequence_id`` and ``offset`` of every piece (``doc_id``, ``row``, ``piece``, ``length``).

    Pieces are dealt by a hash into groups of about ``group_pieces``, which are
    packed apart, the longest pieces first.  Each group leaves about one
    sequence partly filled.  Sequences are filled without gaps and never beyond
    ``capacity``; their numbers are unique but not consecutive.
    """
    groups = -(-max(1, pieces.count()) // group_pieces)

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "row", "piece"], ascending=[False, True, True, True])
        sequence, offset = sum_of_squares(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=group["pack"].to_numpy() * (1 << 32) + sequence, offset=offset)[
            ["doc_id", "row", "piece", "sequence_id", "offset"]]

    return (pieces.select("doc_id", "row", "piece", "length",
                          F.pmod(F.xxhash64("row", "piece"), F.lit(groups)).alias("pack"))
            .groupBy("pack").applyInPandas(
                pack, "doc_id bigint, row bigint, piece int, sequence_id bigint, offset bigint"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int | None = None) -> DataFrame:
    """Encode, cut and pack all documents: one row per piece with its place and
    ids (``doc_id, row, piece, start, length, sequence_id, offset, ids``)."""
    pieces = staged(encode_pieces(docs, tokenizer, capacity, end_id), "packing")
    return _placed(pieces, pieces, capacity)


def packing_digests(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int | None = None) -> DataFrame:
    """``pack_documents`` with the CRC-32 of each piece's ids (little-endian
    unsigned 32-bit integers) in place of the ids, so that no ids are shuffled."""
    pieces = staged(encode_pieces(docs, tokenizer, capacity, end_id), "packing")

    def digest(batches):
        for batch in batches:
            lists = batch["ids"]
            ids, ends = lists.values.to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_numpy()
            crc = pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], crc], names=[*batch.schema.names[:-1], "ids_crc32"])

    digests = pieces.mapInArrow(digest, PIECE_DDL.replace("ids array<int>", "ids_crc32 bigint"))
    return _placed(digests, pieces, capacity)


def _placed(rows: DataFrame, pieces: DataFrame, capacity: int) -> DataFrame:
    places = place_pieces(pieces, capacity).drop("doc_id")
    last = rows.columns[-1]
    return rows.join(places, ["row", "piece"]).select(
        "doc_id", "row", "piece", "start", "length", "sequence_id", "offset", last)
