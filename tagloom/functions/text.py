"""Unicode-aware text helpers expressed as Spark column expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, functions as F, types as T

# Characters Python's str.isspace() accepts: the Unicode White_Space property
# plus the four information separators U+001C..U+001F.
WS = r"[\p{IsWhite_Space}\x1C-\x1F]"
# Letters and numbers, the closest Java class to Python's str.isalnum().
ALNUM = r"\p{L}\p{N}"


def py_strip(col: Column) -> Column:
    """Python ``str.strip()``: remove leading and trailing whitespace."""
    return F.regexp_replace(col, f"^{WS}+|{WS}+$", "")


def is_blank(col: Column) -> Column:
    """True when null, empty or whitespace only."""
    return col.isNull() | (py_strip(col) == "")


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC normalisation (Spark has no built-in for it)."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) and not v.isascii() else v)
