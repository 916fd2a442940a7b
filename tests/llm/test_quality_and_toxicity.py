"""Held-out accuracy of the two document classifiers, gradients, and odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from balancebook.llm.quality import quality_scores, train_quality, with_prediction
from balancebook.llm.samples import held_out
from balancebook.llm.toxicity import fit_severity, toxicity, train_on_flags


def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def test_held_out_quality(spark):
    docs, labels = tables(spark)
    out = with_prediction(quality_scores(docs, train_quality(docs, labels.selectExpr("doc_id", "quality as label")))).join(labels, "doc_id")
    rates = {r.quality: r.rate for r in out.where("held_out").groupBy("quality").agg(F.avg("predicted").alias("rate")).collect()}
    assert rates[1] > 0.97 and rates[0] < 0.3


def test_held_out_toxicity(spark):
    docs, labels = tables(spark)
    out = toxicity(docs, train_on_flags(docs, labels.selectExpr("doc_id", "toxic as label"))).withColumnRenamed("toxic", "found").join(labels, "doc_id")
    rates = {r.toxic: r.rate for r in out.where(held_out()).groupBy("toxic").agg(F.avg(F.col("found").cast("int")).alias("rate")).collect()}
    assert rates[1] > 0.75 and rates[0] < 0.01  # about a tenth of the toxic labels are on texts without any toxic word


def test_severity_orders_grades():
    rows = np.repeat(np.arange(300), 2)
    grades = np.arange(300) % 3
    features = np.stack([grades, np.full(300, 7)], axis=1).ravel()
    model = fit_severity(rows, features, grades, np.ones(300))
    expected = model.exceedance(model.weights[[0, 1, 2]] + model.weights[7]).sum(axis=1)
    assert (np.diff(model.thresholds) >= 0).all() and (np.abs(expected - [0, 1, 2]) < 0.4).all()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "a b"), (2, "x " * 40000), (2, "x")], "doc_id long, text string").withColumn("score", F.lit("clash"))
    labels = spark.createDataFrame([(1, 1), (2, None), (2, 0), (None, 1)], "doc_id long, label int")
    for table in (docs, docs.limit(0)):
        n = table.count()
        for known in (labels, labels.limit(0)):
            assert with_prediction(quality_scores(table, train_quality(table, known))).where("score between 0 and 1").count() == n
            assert toxicity(table, train_on_flags(table, known)).where("not toxic").count() == n
