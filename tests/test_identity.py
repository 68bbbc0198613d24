"""Paths, tag ids and text typing on hand-written values."""

from __future__ import annotations

import zlib

from pyspark.sql import functions as F

from tagloom.functions import paths
from tagloom.functions.tagid import tag_id_struct
from tagloom.operators import edits as E


def _one(spark, col_fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(col_fn(F.col("v"))).collect()]


def test_metric_path_cleans_each_segment(spark):
    got = _one(spark, lambda c: paths.metric_path(F.lit("G"), F.lit("E"), F.lit("D"), c), [
        "Area 1/Equipment-Alpha/Metric°",
        "400 - Clinker Production/451 - Bypass",
        "Linha/Tensão/Ângulo",
        "a%%b//--c---d_/%%/e\\f",
        "",
        None,
    ])
    assert got == [
        "G/E/D/Area 1/Equipment-Alpha/Metric",
        "G/E/D/400 - Clinker Production/451 - Bypass",
        "G/E/D/Linha/Tensão/Ângulo",
        "G/E/D/a_b/c-d/e_f",
        None,
        None,
    ]


def test_metric_path_applies_nfc(spark):
    decomposed = "Tensão"
    got = _one(spark, lambda c: paths.metric_path(F.lit("G"), F.lit("E"), F.lit("D"), c), [decomposed])
    assert got == ["G/E/D/Tensão"]


def test_device_path_needs_group_and_edge(spark):
    df = spark.createDataFrame([("G", "E", "D"), ("", "E", "D"), ("G", None, "D"), ("G", "E", None)],
                               "g string, e string, d string")
    got = [r[0] for r in df.select(paths.device_path(F.col("g"), F.col("e"), F.col("d"))).collect()]
    assert got == ["G/E/D", None, None, "G/E"]


def test_tag_ids_escape_and_checksum(spark):
    rows = _one(spark, tag_id_struct, [
        "Ovalão/Raw Mill/RM-1/ΣCurrent",
        "Plant/Line/Metric%Value",
        "a°/b\U0001F600",
        "Plant//Line/Metric",
        "   ",
        "Velmora/Plant/Line/Metric",
    ])
    assert (rows[0].tag_id, rows[0].escapes) == ("Ovalão.Raw Mill.RM-1.ΣCurrent", 0)
    assert (rows[1].tag_id, rows[1].escapes) == ("Plant.Line.Metric_x0025Value", 1)
    assert (rows[2].tag_id, rows[2].escapes) == ("a_x00B0.b_x1F600", 2)
    assert rows[3].tag_id == "Plant.Line.Metric"
    assert rows[4].tag_id is None and rows[4].checksum is None
    assert rows[5].checksum == "8469ace2"
    assert rows[1].checksum == format(zlib.crc32(rows[1].tag_id.encode()), "08x")


def test_text_values_are_typed_like_python(spark):
    values = ["-3", "1", "1.0", ".5", "1e3", "TRUE", "1d", "5F", "yes", "", "3000000000", " 7 ", "nan", "1_000"]
    got = _one(spark, E.text_value_type, values)
    assert got == ["int", "int", "double", "double", "double", "boolean", "string", "string", "string", "string",
                   "long", "int", "double", "string"]


def test_extra_segments_go_between_device_and_name(spark):
    df = spark.createDataFrame([("G", "E", "D", "M%1", ["Line 1", " x//y "]), ("G", "E", "D", "", ["Line 1"])],
                               "g string, e string, d string, n string, x array<string>")
    cols = [F.col(c) for c in ("g", "e", "d")]
    got = [tuple(r) for r in df.select(paths.metric_path(*cols, F.col("n"), F.col("x")),
                                       paths.device_path(*cols, F.col("x"))).collect()]
    assert got == [("G/E/D/Line 1/x/y/M_1", "G/E/D/Line 1/x/y"), (None, "G/E/D/Line 1")]
