"""Finds documents that hold benchmark items, word for word or nearly so.

Only DataFrame functions run here.  For each item, windows of its own length are laid
over the documents wherever both share a five-word run.  A window's 64-bit SimHash
must be within ``RADIUS`` bits of the item's: the fingerprints are cut into one block
more than that, so near ones agree in a block, and an index on (item, block, value)
finds them all.  Hits are verified by the exact weighted Jaccard similarity of their
shingles, where a shingle weighs as many characters as it has.

Words are runs of characters other than ASCII blanks, A-Z lower-cased.  Items of fewer
than five words are too short to tell and are not looked for.  NULL and blank texts
hold nothing; NULL ids stay NULL; repeated rows give one result row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancebook.operators.joins import broadcast_if_small
from balancebook.session import checkpoint_df

SHINGLE = 5
RADIUS = 15
_BITS = 64 // (RADIUS + 1)
#: Runs of benchmark words that one scan looks for; a larger benchmark takes several scans.
RUNS_PER_SCAN = 500_000
_BLANKS = " \t\n\x0b\f\r"


def words_of(text: Column) -> Column:
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.split(F.btrim(lower, F.lit(_BLANKS)), r"[\x20\x09-\x0D]+")


def _run(words: Column, at: Column) -> Column:
    """Hash of the words from place ``at`` (from 0)."""
    return F.xxhash64(*(F.get(words, at + i) for i in range(SHINGLE)))


def weighted_shingles(words: Column) -> Column:
    """Distinct hashes of the word runs; the last byte of each is its weight, its length in characters up to 255."""
    def weighted(at: Column) -> Column:
        length = sum((F.length(F.get(words, at + i)) for i in range(SHINGLE)), F.lit(0))
        return _run(words, at).bitwiseAND(F.lit(~255)).bitwiseOR(F.least(length, F.lit(255)).cast("long"))

    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE, F.lit(0))), weighted))


def _weight(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0).cast("long"), lambda total, x: total + x.bitwiseAND(F.lit(255)))


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two lists of weighted shingles."""
    return _weight(F.array_intersect(a, b)) / _weight(F.array_union(a, b))


def simhash_blocks(shingles: str) -> Column:
    """The SimHash of weighted shingles as a list of ``RADIUS + 1`` blocks."""
    bit = "(shiftright(h.spread, b) & 1) * 2 - 1"
    sign = f"aggregate(spread, 0L, (total, h) -> total + h.weight * ({bit})) > 0"
    block = f"aggregate(sequence(k * {_BITS}, k * {_BITS} + {_BITS - 1}), 0, (value, b) -> value * 2 + if({sign}, 1, 0))"
    spread = f"transform({shingles}, x -> named_struct('spread', xxhash64(x), 'weight', x & 255))"
    return F.expr(f"transform(array({spread}), spread -> transform(sequence(0, {RADIUS}), k -> {block}))[0]")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """Rows ``doc_id``, ``text_key``, ``item_id``, ``first_word``, ``similarity`` of the best window per document and item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; ``text_key`` is ``xxhash64(text)``.
    """
    items = checkpoint_df(
        benchmark.select("item_id", words_of(F.col("text")).alias("item")).where(F.size("item") >= SHINGLE).distinct()
        .withColumn("n", F.size("item")).withColumn("item_shingles", weighted_shingles(F.col("item")))
        .withColumn("item_blocks", simhash_blocks("item_shingles")).withColumn("item_key", F.xxhash64("item_id", "item")))
    runs = checkpoint_df(
        items.select("item_key", "n", "item", F.explode(F.sequence(F.lit(0), F.col("n") - SHINGLE)).alias("q"))
        .select("item_key", "n", "q", _run(F.col("item"), F.col("q")).alias("run"),
                F.when(F.col("q") > 0, F.xxhash64(F.get("item", F.col("q") - 1))).alias("before")))
    places = (docs.select("doc_id", F.xxhash64("text").alias("text_key"), words_of(F.col("text")).alias("words"))
              .where(F.size("words") >= SHINGLE)
              .select("*", F.explode(F.sequence(F.lit(0), F.size("words") - SHINGLE)).alias("p"))
              .withColumn("run", _run(F.col("words"), F.col("p"))))
    scans = -(-runs.count() // RUNS_PER_SCAN) or 1
    found = [places.join(F.broadcast(runs.where(F.pmod("item_key", F.lit(scans)) == i)), "run") for i in range(scans)]
    # One window per stretch of shared words: the place where it starts, since the words before it differ.
    begins = F.col("before").isNull() | (F.col("p") == 0) | (F.xxhash64(F.get("words", F.greatest(F.col("p") - 1, F.lit(0)))) != F.col("before"))
    start = F.greatest(F.least(F.col("p") - F.col("q"), F.size("words") - F.col("n")), F.lit(0))
    windows = (reduce(DataFrame.unionAll, found).where(begins)
               .select("doc_id", "text_key", "item_key", start.alias("first_word"), F.slice("words", start + 1, F.col("n")).alias("window")))
    prints = checkpoint_df(windows.withColumn("shingles", weighted_shingles(F.col("window"))).drop("window")
                           .withColumn("blocks", simhash_blocks("shingles")))
    index = items.select("item_key", F.posexplode("item_blocks").alias("block", "value"))
    near = (prints.select("doc_id", "text_key", "item_key", "first_word", "shingles", F.posexplode("blocks").alias("block", "value"))
            .join(broadcast_if_small(index), ["item_key", "block", "value"]))
    checked = (near.join(broadcast_if_small(items.select("item_key", "item_id", "item_shingles")), "item_key")
               .withColumn("similarity", similarity(F.col("shingles"), F.col("item_shingles"))).where(F.col("similarity") >= least))
    return (checked.groupBy("doc_id", "text_key", "item_id")
            .agg(F.max(F.struct("similarity", -F.col("first_word"))).alias("best"))
            .select("doc_id", "text_key", "item_id", (-F.col("best.col2")).alias("first_word"), F.col("best.similarity").alias("similarity")))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    tainted = broadcast_if_small(checkpoint_df(benchmark_hits(docs, benchmark, least).select("text_key").distinct()), 16 << 20)
    return docs.join(tainted, F.xxhash64(docs["text"]) == tainted["text_key"], "left_anti")
