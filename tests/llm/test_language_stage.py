"""The corpus pipeline's language stage. All texts here are made up for the tests."""

from __future__ import annotations

import corpus_pipeline


def test_documents_keep_their_own_columns(spark):
    rows = [(1, "the cat sat on the mat", "en", 7.5, "mine"), (2, "the dog sat there", None, 1.0, None),
            (3, "123 !", "en", 2.0, "x"), (4, None, "en", 3.0, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, lang_pred string")
    kept = corpus_pipeline.keep_identified(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.collect()) == [
        (1, "the cat sat on the mat", "en", 7.5, "mine"), (2, "the dog sat there", "en", 1.0, None)]
    assert corpus_pipeline.keep_identified(spark, docs.limit(0), "").count() == 0
