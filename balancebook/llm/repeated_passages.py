"""Removal of passages that occur more than once in a corpus.

A passage counts as repeated where ``min_words`` words in a row, compared in lower
case, stood earlier: in a document with a smaller doc_id, or further up in the same
text.  The first occurrence stays and later ones go, from their first shared word to
their last, whatever text surrounds them and wherever sentences end.

Comparing the ``min_words`` words at every place of every text would move many times
the corpus.  Equal windows have the same smallest hash of a few neighbouring words,
their key, so only windows whose key recurs can be repeated:

* Neighbouring windows that have their key at the same place form one unit.  Keys are
  counted over the corpus.  Bit tables hold those that recur; where they would outgrow
  their bound, each text gets the recurring keys of its own by a join instead.
* Where all units of a key are equal, units are compared whole.  Where they differ, as
  at the ends of a passage, their windows are compared one by one.
* Two keys with the same bit only send more rows to be compared, never change a result.
* What is compared moves once, to where all units with its digest meet.  Keys that hold a
  notable share of all units would burden one task there, so theirs are summarised first
  and joined with the summary.

Rows that repeat both doc_id and text count as one document and are cut alike.
NULL or blank texts have no units.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from balancebook.llm import texts
from balancebook.operators.joins import broadcast_if_small
from balancebook.session import checkpoint_df, release

SMALL_BYTES = 16 << 20
#: Bits for each recurring key, and the most that a table has (16 MB).
KEY_BITS, MOST_BITS = 16, 1 << 27
#: A key is frequent if it has more than one in so many units; so there are fewer frequent keys than this.
FREQUENT_SHARE = 10_000


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the smallest of each ``width`` neighbouring values, the first of equal ones."""
    best, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        left, right = best[:-step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        size += step
    return best


def window_units(hashes: np.ndarray, first_word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of a block of texts, given its word hashes: key, first word and end word in the block."""
    if len(hashes) < size:
        none = np.zeros(0, np.int64)
        return none.view(np.uint64), none, none
    few = max(1, size * 2 // 5)
    at = np.arange(len(hashes) - few + 1)
    keys = texts.sequence_hashes(hashes, at, at + few)
    least = _least(keys, size - few + 1)
    text_end = np.repeat(first_word[1:], np.diff(first_word))
    windows = np.flatnonzero(np.arange(len(least)) + size <= text_end[: len(least)])
    least = least[windows]
    opens = np.ones(len(windows), bool)
    opens[1:] = least[1:] != least[:-1]
    closes = np.ones(len(windows), bool)
    closes[:-1] = opens[1:]
    return keys[least[opens]], windows[opens], windows[closes] + size


def _recurring_keys(docs: DataFrame, size: int) -> DataFrame:
    """The keys of several units, the number of these units, and whether they differ."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in texts.blocks(batch.column(0)):
                hashes, _, _, first_word = texts.words(data, offsets)
                keys, first, end = window_units(hashes, first_word, size)
                digests = texts.sequence_hashes(hashes, first, end)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(digests.view(np.int64))], ["key", "digest"])

    return checkpoint_df(docs.select("text").mapInArrow(keyed, "key long, digest long").groupBy("key")
                         .agg(F.count("*").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high"))
                         .where("n > 1").select("key", "n", F.expr("low <> high").alias("differ")))


def _bit_tables(recurring: DataFrame, bits: int) -> np.ndarray:
    """Two bit tables by the last bits of a key: whether it recurs, and whether its units differ."""
    slots = recurring.select("differ", F.expr(f"key & {bits - 1}L").alias("slot"))
    found = (slots.select("differ", F.expr("slot div 64").alias("at"), F.expr("shiftleft(1L, int(slot % 64))").alias("bit"))
             .groupBy("at").agg(F.expr("bit_or(bit)").alias("recurs"), F.expr("bit_or(if(differ, bit, 0L))").alias("differs")).toArrow())
    tables = np.zeros((2, bits // 64), np.uint64)
    for table, name in zip(tables, ("recurs", "differs"), strict=True):
        table[found["at"].to_numpy()] = found[name].to_numpy().view(np.uint64)
    return tables


def _has(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = keys & np.uint64(64 * len(table) - 1)
    return (table[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1


def _with_own_keys(docs: DataFrame, recurring: DataFrame, size: int) -> DataFrame:
    """The texts that have recurring keys, with lists of these (``recurs``) and of those whose units differ (``differs``)."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in texts.blocks(batch.column(2)):
                hashes, _, _, first_word = texts.words(data, offsets)
                keys, first, _ = window_units(hashes, first_word, size)
                own = batch.select([0, 1]).take(pa.array(row + np.searchsorted(first_word, first, "right") - 1))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(keys.view(np.int64))], ["doc_id", "text_key", "key"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    own = (docs.mapInArrow(keyed, f"doc_id {id_type}, text_key long, key long").join(recurring, "key").groupBy("doc_id", "text_key")
           .agg(F.collect_set("key").alias("recurs"), F.collect_set(F.when(F.col("differ"), F.col("key"))).alias("differs")))
    same = docs["doc_id"].eqNullSafe(own["doc_id"]) & (docs["text_key"] == own["text_key"])
    return docs.join(own, same).select(*(docs[c] for c in docs.columns), "recurs", "differs")


def _compared_units(docs: DataFrame, size: int, most_bits: int) -> DataFrame:
    """The units and single windows that may be repeated, with their digest, place in words and characters, and whether their key is frequent."""
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    recurring = _recurring_keys(docs, size)
    n_keys, n_units = recurring.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequent = recurring.where(F.col("n") > n_units / FREQUENT_SHARE).select("key").toArrow()["key"].to_numpy()
    bits = 1 << max(6, (KEY_BITS * n_keys).bit_length())
    if bits <= most_bits:
        tables = docs.sparkSession.sparkContext.broadcast(_bit_tables(recurring, bits))
    else:
        tables, docs = None, _with_own_keys(docs, recurring, size)

    def marked(keys: np.ndarray, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        if tables:
            return _has(tables.value[0], keys), _has(tables.value[1], keys)
        return tuple(np.isin(keys.view(np.int64), rows.column(name).flatten().to_numpy()) for name in ("recurs", "differs"))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in texts.blocks(batch.column(2)):
                hashes, starts, ends, first_word = texts.words(data, offsets)
                keys, first, end = window_units(hashes, first_word, size)
                may, single = marked(keys, batch.slice(row, len(offsets) - 1))
                often, single, first, end = np.isin(keys[may].view(np.int64), frequent), single[may], first[may], end[may]
                parts = np.where(single, end - first - size + 1, 1)
                nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                first = np.repeat(first, parts) + nth
                end = np.where(np.repeat(single, parts), first + size, np.repeat(end, parts))
                rows = np.searchsorted(first_word, first, "right") - 1
                chars = np.zeros(len(data) + 1, np.int64)
                np.cumsum((data & 0xC0) != 0x80, out=chars[1:])
                start = chars[starts[first]]
                numbers = (first - first_word[rows], end - first, start - chars[offsets[rows]], chars[ends[end - 1]] - start)
                own = batch.select([0, 1]).take(pa.array(row + rows))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(texts.sequence_hashes(hashes, first, end).view(np.int64)), *(pa.array(x.astype(np.int32)) for x in numbers),
                     pa.array(np.repeat(often, parts))],
                    ["doc_id", "text_key", "digest", "word", "n_words", "start", "length", "frequent"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    units = checkpoint_df(docs.mapInArrow(
        listed, f"doc_id {id_type}, text_key long, digest long, word int, n_words int, start int, length int, frequent boolean"))
    release(recurring)
    return units


def _with_first_place(units: DataFrame) -> DataFrame:
    """The units with the first place of their digest, ``kept``; of frequent keys only those that have several places."""
    place = F.struct("doc_id", "text_key", "word")
    seldom = units.where("not frequent").withColumn("kept", F.min(place).over(Window.partitionBy("digest")))
    often = units.where("frequent")
    kept = checkpoint_df(often.groupBy("digest").agg(F.min(place).alias("kept"), F.max(place).alias("last"))
                         .where("kept <> last").select("digest", "kept"))
    return seldom.unionByName(often.join(broadcast_if_small(kept, SMALL_BYTES), "digest"))


def repeated_passages(docs: DataFrame, min_words: int = 20, most_bits: int = MOST_BITS) -> DataFrame:
    """Spans to remove: ``doc_id``, ``text_key``, ``start``, ``length`` (characters), ``n_words``, ``first_doc_id``.

    Every run of at least ``min_words`` words that stood earlier lies in a span; runs that touch form one.
    ``first_doc_id`` is the smallest document that has a part of it first; ``text_key`` is ``xxhash64(text)``.
    ``most_bits`` bounds the tables that every task gets and doesn't change the result.
    """
    units = _compared_units(docs, min_words, most_bits)
    # The first occurrence stays.  In a text that repeats itself at once, a window that overlaps it would cut into it.
    overlaps = (F.struct("doc_id", "text_key").eqNullSafe(F.struct(F.col("kept.doc_id"), F.col("kept.text_key")))
                & (F.col("word") - F.col("kept.word") < min_words))
    later = (_with_first_place(units).where(~overlaps)
             .select("doc_id", "text_key", "word", (F.col("word") + F.col("n_words")).alias("end_word"),
                     "start", (F.col("start") + F.col("length")).alias("end"), F.col("kept.doc_id").alias("first_doc_id")))
    in_text = Window.partitionBy("doc_id", "text_key").orderBy("word", "end_word")
    spans = checkpoint_df(
        later.withColumn("opens", F.coalesce(F.col("word") > F.lag("end_word").over(in_text), F.lit(True)).cast("int"))
        .withColumn("span", F.sum("opens").over(in_text.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("doc_id", "text_key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("word").alias("word"), F.max("end_word").alias("end_word"),
             F.min("first_doc_id").alias("first_doc_id"))
        .select("doc_id", "text_key", "start", (F.col("end") - F.col("start")).alias("length"),
                (F.col("end_word") - F.col("word")).cast("long").alias("n_words"), "first_doc_id"))
    release(units)
    return spans


def without_repeats(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; documents left without a word go."""
    spans = repeated_passages(docs, min_words)
    cuts = next(name for n in range(len(docs.columns) + 1) if (name := f"cuts_{n}") not in docs.columns)
    found = checkpoint_df(spans.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_list(F.struct("start", "length"))).alias(cuts)))
    release(spans)
    found = broadcast_if_small(found, SMALL_BYTES)
    joined = docs.join(found, docs["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(docs["text"]) == found["text_key"]), "left") \
        .select(*(docs[c] for c in docs.columns), found[cuts])
    # The text before each cut, from where the cut before it ended, and then the rest.
    kept = F.expr(f"""
        concat(aggregate({cuts}, named_struct('out', '', 'at', 0),
                 (a, c) -> named_struct('out', concat(a.out, substring(text, a.at + 1, c.start - a.at)), 'at', c.start + c.length),
                 a -> a.out),
               substring(text, element_at({cuts}, -1).start + element_at({cuts}, -1).length + 1))""")
    return (joined.withColumn("text", F.when(F.col(cuts).isNull(), F.col("text")).otherwise(kept))
            .where(F.col(cuts).isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(docs.columns))
