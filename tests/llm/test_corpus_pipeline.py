"""Stages of the corpus pipeline, on texts made up for the tests."""

from __future__ import annotations

from corpus_pipeline import known_language


def test_unlabelled_documents_stay(spark):
    rows = [(1, "Some words.", None), (2, "語", None), (3, "12 - 34", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]
