"""Canonical slash-separated paths for devices and metrics.

Each input value is split on ``/`` only.  Every segment is NFC-normalised,
trimmed, whitespace runs become one space, any other character that is not a
letter, number, ``.``, ``_`` or ``-`` becomes ``_``; runs of ``_`` and then of
``-`` collapse to one, and ``_``, space and ``-`` are stripped from both ends.
Empty segments are dropped and the rest joined with ``/``.  Case is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from .text import ALNUM, WS, nfc


def clean_segment(seg: Column) -> Column:
    s = F.regexp_replace(seg, f"^{WS}+|{WS}+$", "")
    s = F.regexp_replace(s, f"{WS}+", " ")
    s = F.regexp_replace(s, f"[^{ALNUM}._\\- ]", "_")
    s = F.regexp_replace(s, "_{2,}", "_")
    s = F.regexp_replace(s, "-{2,}", "-")
    return F.regexp_replace(s, "^[_ \\-]+|[_ \\-]+$", "")


def path_segments(value: Column, normalized: bool = False) -> Column:
    """array<string> of the cleaned, non-empty segments of one raw value.

    ``normalized`` tells that the value is already NFC (skips the Python step).
    """
    text = value if normalized else nfc(value)
    parts = F.split(F.coalesce(text, F.lit("")), "/")
    cleaned = F.transform(parts, clean_segment)
    return F.filter(cleaned, lambda x: x != "")


def _extra_segments(extra: Column | None) -> Column:
    """Cleaned segments of an array<string> of extra path parts (each part may
    itself hold several ``/``-separated segments)."""
    if extra is None:
        return F.array().cast("array<string>")
    return path_segments(F.array_join(F.coalesce(extra, F.array().cast("array<string>")), "/"))


def _joined(*segments: Column) -> Column:
    """The segments as one path, null if there are none.  Segments are never empty,
    so they are cleaned once for the test and for the path."""
    return F.nullif(F.array_join(F.concat(*segments), "/"), F.lit(""))


def device_path(group: Column, edge: Column, device: Column, extra: Column | None = None) -> Column:
    """Device path, or null when group or edge is empty or no segment survives.
    ``extra`` (array<string>) adds segments after the device's."""
    path = _joined(path_segments(group), path_segments(edge), path_segments(device), _extra_segments(extra))
    return F.when((F.coalesce(group, F.lit("")) != "") & (F.coalesce(edge, F.lit("")) != ""), path)


def metric_path(group: Column, edge: Column, device: Column, name: Column, extra: Column | None = None) -> Column:
    """Metric path: device segments, then ``extra`` segments, then the name's;
    null when the name is empty, no device segment survives, or neither the
    extras nor the name give a segment."""
    dev = _joined(path_segments(group), path_segments(edge), path_segments(device))
    met = _joined(_extra_segments(extra), path_segments(name))
    return F.when(F.coalesce(name, F.lit("")) != "", F.concat(dev, F.lit("/"), met))


def metric_path_under(dev_path: Column, name: Column) -> Column:
    """Metric path below an already normalised device path."""
    return F.when(F.coalesce(name, F.lit("")) != "", F.concat(dev_path, F.lit("/"), _joined(path_segments(name))))
