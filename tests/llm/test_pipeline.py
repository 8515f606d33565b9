"""The pipeline's stages keep documents whole and pass on what the one before has kept."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_columns_and_shrink(spark, small_root):
    docs = spark.read.parquet(os.path.join(small_root, "documents.parquet"))
    packed = corpus_pipeline.run(spark, small_root)
    kept = packed.select("doc_id").distinct()
    assert 0 < kept.count() < docs.count() and kept.join(docs, "doc_id", "left_anti").isEmpty()
    first = corpus_pipeline.keep_good_documents(spark, docs, small_root)
    assert corpus_pipeline.cut_boilerplate(spark, first, small_root).columns == docs.columns
