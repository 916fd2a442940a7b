"""Stages of the corpus pipeline on small made-up documents."""

from corpus_pipeline import keep_known_languages


def test_corpus_without_language_labels_stays(spark):
    rows = [(1, "the cat and the dog", None), (2, "der Hund", None), (3, None, None), (4, "12 !?", None), (5, "", None), (None, "日本", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(row.doc_id or 0 for row in keep_known_languages(spark, docs, "").collect()) == [0, 1, 2]
