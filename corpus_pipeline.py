"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with the
columns of ``documents``; the last returns the packed pieces.  ``run`` writes every
stage's result to the shared checkpoint folder and reads it again for the next, so a
stopped run loses at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancebook.llm.decontamination import without_benchmark
from balancebook.llm.language_id import UNKNOWN, identify_languages, language_samples
from balancebook.llm.packing import pack_documents
from balancebook.llm.queries import tokenizer_path
from balancebook.llm.repeated_passages import without_repeats
from balancebook.llm.shingle_join import one_per_group
from balancebook.session import checkpoint_df


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without an identifiable language go; where no samples tell languages apart, only those without a letter."""
    samples = language_samples(docs)
    if not samples:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    return identify_languages(docs, samples).where(f"lang_pred <> '{UNKNOWN}'").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages that an earlier document holds are cut out."""
    return without_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold an item of the folder's ``benchmark`` table go."""
    return without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """What is left, as token sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = checkpoint_df(stage(spark, docs, sf_dir))
    return docs
