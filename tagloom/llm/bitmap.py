"""A bitmap of keys that spares most rows without a partner a shuffle.

It has the same size, 16 MB, for any number of keys.  It passes every key it was
made of and, the fuller it is, more of the others, so an exact join or count
always follows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

WORDS = 1 << 21


def bitmap_of(keys: DataFrame) -> np.ndarray:
    """One bit for each hash in the only column of ``keys``, merged on the executors."""
    key = F.col(keys.columns[0])
    bit = F.pmod(F.shiftright(key, 40), F.lit(64)).cast("int")
    words = keys.groupBy(F.pmod(key, F.lit(WORDS)).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("bits")).toArrow()
    out = np.zeros(WORDS, np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out


def in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    keys = keys.view(np.int64)
    return (bitmap[keys % WORDS] >> ((keys >> 40) % 64)) & 1 == 1


def may_match(keys: DataFrame, *columns: str) -> Column:
    """A condition on rows that have ``columns``: false only if ``keys`` surely lacks their values."""
    sent = keys.sparkSession.sparkContext.broadcast(bitmap_of(keys.select(F.xxhash64(*columns).alias("key"))))

    @F.pandas_udf("boolean")
    def found(key: pd.Series) -> pd.Series:
        return pd.Series(in_bitmap(sent.value, key.to_numpy(np.int64)))

    return found(F.xxhash64(*columns))
