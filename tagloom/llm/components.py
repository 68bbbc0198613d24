"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .rows import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node
    of the edges ``a``, ``b`` but the roots themselves.

    Two steps alternate until nothing changes: each node hands the smallest node
    it knows to its larger neighbours, then to its smaller ones.  That takes
    about as many rounds as the logarithm of the longest path, and never gathers
    a component in one place.
    """
    now = staged(_downward(edges.select("a", "b")), "components")
    mark = _mark(now)
    while True:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        now = _downward(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = now.groupBy("a").agg(F.min("b").alias("least"))
        joined = now.join(least, "a")
        now = staged(_downward(joined.select("b", "least").union(least.select("a", "least")).toDF("a", "b")), "components")
        before, mark = mark, _mark(now)
        if mark == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _downward(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
