"""Bounded samples of labelled documents, for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Documents whose ``crc32`` of the id leaves this remainder are held out of every training set.
FOLDS, HELD_OUT = 5, 0


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the held-out fifth; one without an id does not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == HELD_OUT, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, per_label: int, max_chars: int = 50_000) -> DataFrame:
    """At most ``per_label`` documents of each label, as (doc_id, text, label), chosen by the hash of their id.

    ``labels`` has (doc_id, label).  NULL labels, held-out documents and NULL or empty texts are not sampled.  Of a
    text longer than ``max_chars`` the sample has a passage of that length, from a place that the id's hash sets.
    Ids are ranked before their texts are fetched, so a frequent label moves only ids.  An id with several labels
    counts under the smallest.
    """
    able = docs.where(F.length("text") > 0).select("doc_id").distinct()
    usable = (labels.where("label is not null and doc_id is not null").where(~held_out())
              .groupBy("doc_id").agg(F.min("label").alias("label")).join(able, "doc_id"))
    chosen = _first_ids(few_per_part(usable, per_label), per_label, "label").select("doc_id", "label")
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - max_chars, F.lit(0)) + 1).cast("int")
    found = docs.select("doc_id", "text").where(F.length("text") > 0).join(F.broadcast(chosen), "doc_id")
    passage = F.substring(F.col("text"), start + 1, F.lit(max_chars))
    return found.select("doc_id", passage.alias("text"), "label").dropDuplicates(["doc_id"])


def few_per_part(usable: DataFrame, per_label: int) -> DataFrame:
    """Of each partition's ids at most ``per_label`` of each label, so that no task ranks all ids of a frequent label."""
    return _first_ids(usable.withColumn("part", F.spark_partition_id()), per_label, "label", "part")


def _first_ids(ids: DataFrame, n: int, *groups: str) -> DataFrame:
    ranked = Window.partitionBy(*groups).orderBy(F.xxhash64("doc_id"), "doc_id")
    return ids.withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= n).drop("place")
