"""Runnable jobs over a folder of tables: each takes ``(spark, folder)``, reads
a whole table and returns one row per document, piece, page or component."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import new_output_dir
from . import (decontamination, html_extraction, language_model, near_duplicates, packing, quality_rules,
               repeated_passages, secrets, token_counts, token_files, weak_labels, whitening)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and report, from the files, where each document starts and what it holds."""
    path = new_output_dir(spark, "token_files")
    token_files.write_token_files(table(spark, folder, "documents"), path, tokenizer("word_bpe_49k.json"), end_id=2)
    return token_files.token_digests(token_files.read_token_files(spark, path))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, weak parts included where they complete one."""
    return secrets.secret_report(secrets.find_secrets(table(spark, folder, "documents")))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document and whether it exceeds a context of 1,024 tokens."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), limit=1024)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens."""
    return packing.packing_digests(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), 4096,
                                   end_id=1).drop("row")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats ten-word windows of the benchmark."""
    return decontamination.contamination(decontamination.find_benchmark(
        table(spark, folder, "documents"), table(spark, folder, "benchmark"), window=10))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether it passes the quality rules."""
    docs = table(spark, folder, "documents")
    model = quality_rules.fit_quality_model(docs, table(spark, folder, "labels"))
    return quality_rules.judge_documents(docs, model)


def weakly_labelled_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with the classifier that overlapping rough labellers train."""
    docs = table(spark, folder, "documents")
    return weak_labels.score_documents(docs, weak_labels.fit_scorer(docs, table(spark, folder, "labels")))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a backoff model that six sevenths of them train."""
    return language_model.score_documents(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.group_near_duplicates(table(spark, folder, "documents"), threshold=0.8)


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without strings of 200 bytes that occur more than once."""
    return repeated_passages.remove_repeats(table(spark, folder, "documents"), length=200, texts=False).drop("text")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the eight main components of all of them, each scaled to unit variance."""
    vectors = table(spark, folder, "embeddings")
    fitted = whitening.fit_whitening(vectors, components=8)
    return whitening.whiten(vectors, fitted).withColumn(
        "identity_error", F.lit(whitening.identity_error(vectors, fitted)))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length."""
    return html_extraction.extract_pages(table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint"))
