"""Made-up documents for the document operators."""

from __future__ import annotations

import os
import random

import pytest

DDL = "doc_id bigint, text string, n_tokens string, row int, n_chars bigint"


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts():
    """Invented texts: empty, blank, very long, repeated, beyond ASCII, and with control characters."""
    rng = random.Random(5)
    words = ["river", "Stone", "über", "naïve", "漢字", "don't", "we're", "a", "the", "42", "7.5", "🙂", "end.", "\x1c", "\x85"]
    made = [rng.choice(["", " ", "\n", "  "]).join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(30)]
    long = " ".join(f"word{rng.randint(0, 999)}" for _ in range(9000))
    return [None, "", " \n\t ", "x" * 5000, long, "same text twice", "same text twice", "cut <|endoftext|> here", *made]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """With columns whose names clash with those of results, and nulls everywhere."""
    return spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(odd_texts)], DDL)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DDL)
