"""Groups spelling variants: words of a corpus that differ in one character, under their most frequent form.

Near words are found by asymmetric chunks.  The shorter word of a pair (either, if equally long) is cut
into two disjoint chunks, and one edit leaves one of them whole.  The other word contributes the grams
of a chunk's length that stand at the chunk's place or one further on, as far as the difference in length
shifts them.  Within the half that the edit touches, the same holds again for its two halves, so words
meet only if they agree in three quarters of their characters: common beginnings and endings don't
bring large groups together.  Pairs that meet are verified by their edit distance.

NULL texts hold no words.  Repeated rows count each time.  An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancebook.operators.joins import broadcast_if_small
from balancebook.session import checkpoint_df, release

#: Letters are A to Z and all characters from U+00C0 to U+00FF; only A to Z are lower-cased.
LETTERS = "A-Za-zÀ-ÿ"
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
_WORD_END = re.compile(f"[^{LETTERS}]")
_STRETCH = 1 << 20
_DISTINCT_WORDS = 200_000


def stretches(text: str) -> Iterator[str]:
    """A text in parts of about a million characters that end where a word does."""
    start = 0
    while start < len(text):
        end = _WORD_END.search(text, start + _STRETCH)
        yield text[start : end.start() if end else len(text)]
        start = end.start() if end else len(text)


def lowered_words(text: str) -> list[bytes]:
    """The lower-cased runs of letters of a text, in order, in Latin-1."""
    return text.encode("latin-1", "replace").translate(_LOWER).split()


def count_words(docs: DataFrame) -> DataFrame:
    """Each distinct word of the texts and how often it stands there (``word``, ``n``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                for part in stretches(text.as_py() or ""):
                    counts.update(lowered_words(part))
            if len(counts) > _DISTINCT_WORDS:
                yield _as_batch(counts)
                counts.clear()
        if counts:
            yield _as_batch(counts)

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _as_batch(counts: Counter[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in counts]), pa.array(counts.values(), pa.int64())], ["word", "n"])


def near_words(words: DataFrame) -> DataFrame:
    """Each pair (``a``, ``b``) of distinct words that one inserted, deleted or replaced character turns into each other, once.

    ``words`` needs ``word``, without repeats.
    """
    length = F.char_length("word")
    sized = words.select("word", length.alias("size"))
    # A word's quarters start here.  Leaving out quarter k of the shorter word leaves what both words share.
    start = lambda size, k: F.floor(F.col(size) * k / 4).cast("int")
    cuts = [F.struct(F.lit(k).alias("quarter"), start("base", k).alias("at"), start("base", k + 1).alias("end")) for k in range(4)]

    def keys(longer: int) -> DataFrame:
        """Keys of all words seen as ``longer`` characters longer than their partner."""
        cut = sized.withColumn("base", F.col("size") - longer).withColumn("cut", F.explode(F.array(*cuts)))
        return cut.select("word", F.col("base").alias("size"), "cut.quarter", F.expr("substring(word, 1, cut.at)").alias("before"),
                          F.expr(f"substring(word, cut.end + 1 + {longer})").alias("after"))

    shorter = keys(0).withColumnRenamed("word", "a")
    other = keys(0).unionByName(keys(1)).withColumnRenamed("word", "b")
    same_size = F.char_length("a") == F.char_length("b")
    return (shorter.join(other, ["size", "quarter", "before", "after"])
            .where((~same_size | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1)).select("a", "b").distinct())


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Every word with its usual spelling, for the words of at least ``min_length`` characters and ``min_count`` occurrences.

    ``words`` holds distinct ``word`` and ``n``.  Columns: ``word``; ``form``, its near word of largest n (then the smallest) if
    that is at least ``ratio`` times the word's own; ``root``, the form's form and so on to the last, the word itself if it has
    none; ``n``; ``n_near``, the number of near words; ``form_n``.  ``ratio`` must exceed 1, so that forms lead to an end.
    """
    if ratio <= 1:
        raise ValueError("ratio must exceed 1")
    known = checkpoint_df(words.where((F.char_length("word") >= min_length) & (F.col("n") >= min_count)).select("word", "n"))
    pairs = checkpoint_df(near_words(known))
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")),
                                          F.struct(F.col("b").alias("word"), F.col("a").alias("near")))).alias("p")).select("p.*")
    counted = both.join(broadcast_if_small(known.select(F.col("word").alias("near"), F.col("n").alias("near_n"))), "near")
    best = counted.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    usual = F.when(-F.col("best.col1") >= ratio * F.col("n"), F.col("best.near"))
    formed = checkpoint_df(known.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), usual.alias("form"),
        F.when(usual.isNotNull(), -F.col("best.col1")).alias("form_n")))
    roots = _roots(formed.where("form is not null").select("word", F.col("form").alias("root")))
    result = checkpoint_df(formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
    release(known, pairs, formed, roots)
    return result


def _roots(links: DataFrame) -> DataFrame:
    """Follow each word's form to the last.  Every round doubles the steps taken; counts double per step, so few rounds do."""
    current = checkpoint_df(links.withColumn("moved", F.lit(True)))
    while not current.where("moved").isEmpty():
        further = current.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumped = checkpoint_df(current.join(broadcast_if_small(further), "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        release(current)
        current = jumped
    return current
