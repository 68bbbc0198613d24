"""Historian tag ids: the dot-separated, escaped form of a metric path.

The path is trimmed and split on ``/``; empty segments are dropped and each
segment trimmed.  A blank path or a whitespace-only segment has no tag id.
Letters, numbers, space, ``.``, ``_`` and ``-`` are kept, other whitespace
becomes a space and any other character ``_x`` plus at least four upper-case
hex digits of its code point.  The checksum is CRC-32 of the UTF-8 id.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from .text import ALNUM, WS, py_strip

_KEEP = f"^[{ALNUM} ._\\-]*$"


def _escape_char(c: Column) -> Column:
    return (
        F.when(c.rlike(f"^[{ALNUM} ._\\-]$"), c)
        .when(c.rlike(f"^{WS}$"), F.lit(" "))
        .otherwise(F.format_string("_x%04X", F.ascii(c)))
    )


def _raw_segments(path: Column) -> Column:
    trimmed = py_strip(path)
    return F.filter(F.split(trimmed, "/"), lambda s: s != "")


def _segments(path: Column) -> tuple[Column, Column]:
    """The trimmed segments, and whether the path has a tag id."""
    segs = F.transform(_raw_segments(path), py_strip)
    return segs, path.isNotNull() & (F.size(segs) > 0) & ~F.exists(segs, lambda s: s == "")


def _escaped(segs: Column) -> Column:
    def esc(seg: Column) -> Column:
        chars = F.regexp_extract_all(seg, F.lit("(?s)."), 0)
        return F.when(seg.rlike(_KEEP), seg).otherwise(F.array_join(F.transform(chars, _escape_char), ""))

    return F.array_join(F.transform(segs, esc), ".")


def tag_id_struct(path: Column) -> Column:
    """struct<tag_id string, escapes int, checksum string>; all null on error.

    ``escapes`` counts replaced characters (whitespace and hex escapes).
    """
    segs, good = _segments(path)

    def count(seg: Column) -> Column:
        chars = F.regexp_extract_all(seg, F.lit("(?s)."), 0)
        return F.when(seg.rlike(_KEEP), F.lit(0)).otherwise(
            F.size(F.filter(chars, lambda c: ~c.rlike(f"^[{ALNUM} ._\\-]$")))
        )

    tag = _escaped(segs)
    escapes = F.aggregate(F.transform(segs, count), F.lit(0), lambda a, b: a + b)
    checksum = F.lpad(F.lower(F.hex(F.crc32(F.encode(tag, "UTF-8")))), 8, "0")
    return F.when(good, F.struct(tag.alias("tag_id"), escapes.cast("int").alias("escapes"), checksum.alias("checksum"))).otherwise(
        F.struct(F.lit(None).cast("string").alias("tag_id"), F.lit(None).cast("int").alias("escapes"),
                 F.lit(None).cast("string").alias("checksum"))
    )


def tag_id(path: Column) -> Column:
    """The tag id alone, without the cost of the other two."""
    segs, good = _segments(path)
    return F.when(good, _escaped(segs))
