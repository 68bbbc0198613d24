"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)``, works on all documents that the one
before it kept, and returns a DataFrame.  ``folder`` holds the ``labels`` and
``benchmark`` tables.  All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tagloom.llm import decontamination, near_duplicates, packing, quality_rules, secrets
from tagloom.session import new_output_dir


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    model = quality_rules.fit_quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality_rules.kept_documents(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.one_of_each_group(docs, threshold=0.8)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of a benchmark item."""
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), window=10)


def mask_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return secrets.mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 4,096."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, capacity=4096, end_id=1)


STAGES = [
    ("quality rules", reject_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``.  Each result is written to the
    shared work folder and read again, so a lost executor never repeats an earlier stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = new_output_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
