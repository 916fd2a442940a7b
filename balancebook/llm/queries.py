"""Corpus jobs over a folder of tables: each function reads its whole table and returns the full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancebook.llm.decontamination import benchmark_hits
from balancebook.llm.language_id import identify_languages, language_samples
from balancebook.llm.online_packing import pack_online
from balancebook.llm.packing import pack_documents
from balancebook.llm.quality import quality_scores, train_quality, with_prediction
from balancebook.llm.repeated_passages import repeated_passages
from balancebook.llm.samples import held_out
from balancebook.llm.shingle_join import near_copy_groups
from balancebook.llm.topk_search import top_k
from balancebook.llm.toxicity import toxicity, train_on_flags
from balancebook.llm.url_filter import judge_urls
from balancebook.llm.whitening import whiten

#: Sites and sections whose standing is known.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def passages_to_remove(spark: SparkSession, folder: str) -> DataFrame:
    """Character spans of passages that an earlier document, or an earlier place, already holds."""
    return repeated_passages(_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that a model trained on ``labels.toxic`` finds toxic, with grade and expected severity."""
    docs = _table(spark, folder, "documents")
    return toxicity(docs, train_on_flags(docs, _table(spark, folder, "labels").selectExpr("doc_id", "toxic as label"))).where("toxic")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    return top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def shingle_join(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that three-word shingles link at 90 per cent similarity or more."""
    return near_copy_groups(_table(spark, folder, "documents"), words=3, percent=90)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    return identify_languages(docs.select("doc_id", "text"), language_samples(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences of at most 2048."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_path())


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold benchmark items, with the items."""
    return benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learnt from four fifths of ``labels.quality``."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").selectExpr("doc_id", "quality as label")
    return with_prediction(quality_scores(docs, train_quality(docs, labels)))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for the URL of every page."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def online_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as windows of at most 1024 byte-level tokens, with a checksum of each piece's ids."""
    pieces = pack_online(_table(spark, folder, "documents"), tokenizer_path(BYTE_TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The sixteen coordinates of largest spread of every embedding, whitened."""
    return whiten(_table(spark, folder, "embeddings"))
