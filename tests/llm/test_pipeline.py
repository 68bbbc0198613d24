"""The pipeline's stages on the small tables and on the ones with odd rows."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
import corpus_pipeline


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stages_keep_columns_and_pack_what_is_left(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for stage_name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        docs = docs.checkpoint()
        after = docs.count()
        assert after == before if stage_name == "secret scan" else 0.4 * before < after <= before
        before = after
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 4096").count() == 0
