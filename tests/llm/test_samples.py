"""Samples of labelled documents on small made-up tables."""

from pyspark.sql import functions as F

from balancebook.llm.samples import few_per_part, held_out, labelled_texts


def test_sample_is_the_first_ids_by_hash(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("a text").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias("label")).repartition(6)
    ranked = labels.where(~held_out()).orderBy(F.xxhash64("doc_id")).collect()
    expected = {row.doc_id for label in (0, 1) for row in [x for x in ranked if x.label == label][:50]}
    assert {row.doc_id for row in labelled_texts(docs, labels, 50).collect()} == expected


def test_each_partition_sends_few_ids(spark):
    labels = spark.range(0, 3000, 1, 6).select(F.col("id").alias("doc_id"), (F.col("id") % 10 == 0).cast("int").alias("label"))
    assert few_per_part(labels, 20).groupBy("label").count().orderBy("label").collect() == [(0, 120), (1, 120)]


def test_long_texts_give_a_passage(spark):
    text = "".join(chr(97 + i % 26) for i in range(500))
    docs = spark.createDataFrame([(i, text if i % 2 else "short", "xy"[i % 2]) for i in range(1, 40)] + [(50, "", "x"), (51, None, "y")], "doc_id long, text string, lang string")
    found = labelled_texts(docs, docs.select("doc_id", F.col("lang").alias("label")), 9, 100).collect()
    assert [sum(row.label == label for row in found) for label in "xy"] == [9, 9]
    long = {row.text for row in found if row.label == "y"}
    assert len(long) > 1 and all(len(x) == 100 and x in text for x in long) and {row.text for row in found if row.label == "x"} == {"short"}
