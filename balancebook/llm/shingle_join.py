"""Similarity self-join on word shingles, with connected groups of near copies.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold.  The join filters by prefixes under two global token orders:

* Texts with equal sets form one class; everything below works on classes.
* Both orders put rare shingles first.  They differ in how counts are graded
  and ties broken.  Linked sets must share a token in their prefixes under
  *every* order, so candidates come from the first order's prefixes and must
  also meet in the second's before their full sets are compared.
* Each set has a short signature: the parity of its tokens under each of a few
  hundred hash values.  Two signatures differ in no more bits than the sets differ
  in tokens, so pairs with too many differing bits go before any set is fetched.
  Counts per hash value do the same for long texts, whose parities differ by chance.
* Rarity comes from fixed-size tables of hashed counters over the whole corpus.
  A collision only moves a shingle in the orders, never a result.
* A bucket (the classes that share a prefix token) is not expanded into all
  pairs.  First each member meets the bucket's pivot, the class with the fewest
  rarer shingles, which is the likely centre of a group of copies.  Then only
  members outside the pivot's group meet the rest, because pairs inside one
  group cannot change the groups.  No link between two groups is lost.

NULL and blank texts have an empty set and link with nothing.  Repeated rows
are ordinary copies.  An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from balancebook.llm import texts
from balancebook.llm.components import connected_groups
from balancebook.operators.joins import broadcast_if_small
from balancebook.session import checkpoint_df, release

COUNTERS = 1 << 20
SIGNATURE = ["s0", "s1", "s2", "s3"]
_STRIPES = 128
#: Lists of ids or tokens up to this estimated size are sent to the texts; longer ones are joined by shuffling.
SMALL_BYTES = 16 << 20


class Rarity:
    """Grades shingles by how often they are expected in the corpus, from two fixed tables of hashed counters.

    The estimate is the larger of the count under the shingle's own counter and the product of its words'
    shares.  The first catches passages that many texts repeat, the second common words that meet by chance.
    """

    def __init__(self, words: np.ndarray, shingles: np.ndarray):
        self.total = max(float(words.sum()), 1.0)
        self.word_logs = np.log2(np.maximum(words, 1) / self.total).astype(np.float32)
        self.shingle_logs = np.log2(np.maximum(shingles, 1)).astype(np.float32)

    def grades(self, hashes: np.ndarray, first_word: np.ndarray, found: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
        """Expected log2 counts of the shingles ``found`` in a block of texts."""
        sums = np.zeros(len(hashes) + 1)
        np.cumsum(self.word_logs[_counter(hashes)], out=sums[1:])
        at = np.arange(len(found)) + np.repeat(first_word[:-1] - first[:-1], np.diff(first))
        ends = np.minimum(at + size, np.repeat(first_word[1:], np.diff(first)))
        chance = np.round(sums[ends] - sums[at] + np.log2(self.total), 1)
        return np.maximum(chance, self.shingle_logs[_counter(found)])


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(COUNTERS - 1)).astype(np.int64)


def rarity(docs: DataFrame, words: int) -> Rarity:
    """Count words and shingles over all texts, into tables whose size doesn't depend on the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 * COUNTERS, np.int64)
        for batch in batches:
            for _, data, offsets in texts.blocks(batch.column(0)):
                hashes, _, _, first_word = texts.words(data, offsets)
                found, _ = texts.shingles(hashes, first_word, words)
                totals[:COUNTERS] += np.bincount(_counter(hashes), minlength=COUNTERS)
                totals[COUNTERS:] += np.bincount(_counter(found), minlength=COUNTERS)
        yield _stripes({i: x for i, x in enumerate(totals.reshape(_STRIPES, -1)) if x.any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for stripe, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                part = _unpacked(packed.as_py())
                totals[stripe] = totals[stripe] + part if stripe in totals else part
        yield _stripes(totals)

    schema = "stripe int, packed binary"
    parts = docs.select("text").mapInArrow(count, schema).repartition(_STRIPES, "stripe").mapInArrow(add, schema)
    counts = np.zeros((_STRIPES, 2 * COUNTERS // _STRIPES), np.int64)
    for row in parts.toLocalIterator():  # one row per stripe of the fixed-size tables
        counts[row.stripe] = _unpacked(row.packed)
    return Rarity(*counts.reshape(2, -1))


def _stripes(totals: dict[int, np.ndarray]) -> pa.RecordBatch:
    packed = [zlib.compress(x.astype(np.int64).tobytes(), 1) for x in totals.values()]
    return pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(packed, pa.binary())], ["stripe", "packed"])


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.int64)


def prefix_length(size: int, percent: int) -> int:
    """Tokens of a set of ``size`` that must include a shared one, if the set links with any other."""
    return size - -(-percent * size // 100) + 1


def prefixes(tokens: np.ndarray, grades: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The prefixes of a sorted token set under the two orders: fine grades, and whole grades with other tie-breaks."""
    length = prefix_length(len(tokens), percent)
    first = np.argsort(grades, kind="stable")[:length]
    coarse = np.clip(grades + 64, 0, 127).astype(np.uint64)
    second = np.argsort((coarse << np.uint64(57)) | (texts.mix(tokens) >> np.uint64(7)), kind="stable")[:length]
    return tokens[first], tokens[second]


def _sets(batch: pa.RecordBatch, words: int, rare: Rarity) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per row its distinct shingles, sorted, and their grades."""
    for row, data, offsets in texts.blocks(batch.column("text")):
        hashes, _, _, first_word = texts.words(data, offsets)
        found, first = texts.shingles(hashes, first_word, words)
        grades = rare.grades(hashes, first_word, found, first, words)
        for i in range(len(offsets) - 1):
            tokens, at = np.unique(found[first[i] : first[i + 1]], return_index=True)
            yield row + i, tokens, grades[first[i] + at]


def _class_id(tokens: np.ndarray) -> int:
    """One 63-bit id per distinct set."""
    spread = texts.mix(tokens ^ np.uint64(0xD1B54A32D192ED03))
    return int(texts.mix(np.array([spread.sum(dtype=np.uint64) + np.uint64(len(tokens))]))[0] >> np.uint64(1))


def signature(tokens: np.ndarray) -> np.ndarray:
    """The parity of the number of tokens under each hash value, as 64-bit words."""
    odd = np.bincount((texts.mix(tokens) & np.uint64(64 * len(SIGNATURE) - 1)).astype(np.int64), minlength=64 * len(SIGNATURE)) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def profile(tokens: np.ndarray) -> bytes:
    """How many tokens fall under each of 256 hash values, up to 255 each."""
    return np.minimum(np.bincount((texts.mix(tokens) >> np.uint64(56)).astype(np.int64), minlength=256), 255).astype(np.uint8).tobytes()


def _long_lists(lists: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(lists) + 1, np.int32)
    np.cumsum([len(x) for x in lists], out=offsets[1:])
    values = np.concatenate(lists) if lists else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def near_copy_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``class_id``, ``group_id`` and ``text_key``.

    ``docs`` needs ``doc_id`` and ``text``.  ``component_id`` is the smallest doc_id that links of at least
    ``percent`` per cent similarity on ``words``-word shingles reach.  ``class_id`` is equal for equal sets and
    NULL for empty ones, whose component is the document itself; ``group_id`` is equal within a component.
    ``text_key`` is ``xxhash64(text)``.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    rare = spark.sparkContext.broadcast(rarity(docs, words))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes, classes, first, signatures, profiles = [], [], [], [], [], []
            for row, tokens, grades in _sets(batch, words, rare.value):
                rows.append(row)
                sizes.append(len(tokens))
                classes.append(_class_id(tokens) if len(tokens) else None)
                first.append(prefixes(tokens, grades, percent)[0] if len(tokens) else tokens)
                signatures.append(signature(tokens))
                profiles.append(profile(tokens))
            words_of = np.array(signatures, np.int64).reshape(-1, len(SIGNATURE))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).take(pa.array(rows, pa.int64())) for i in (0, 1)), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
                 _long_lists(first), *(pa.array(x) for x in np.ascontiguousarray(words_of.T)), pa.array(profiles, pa.binary())],
                ["doc_id", "text_key", "n_shingles", "class_id", "prefix", *SIGNATURE, "profile"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    listed = checkpoint_df(docs.mapInArrow(
        describe, f"doc_id {id_type}, text_key long, n_shingles long, class_id long, prefix array<long>, "
                  f"{', '.join(f'{s} long' for s in SIGNATURE)}, profile binary"))
    buckets = _buckets(listed)
    described = checkpoint_df(listed.drop("prefix"))
    release(listed)
    classes = described.where("class_id is not null").groupBy("class_id").agg(
        F.min("doc_id").alias("first_doc"), F.min(F.struct("doc_id", "text_key")).alias("member"))
    signatures = checkpoint_df(described.where("class_id is not null").groupBy("class_id").agg(
        F.min("n_shingles").alias("n"), *(F.min(s).alias(s) for s in (*SIGNATURE, "profile"))))

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = checkpoint_df(_near_signatures(pairs, signatures, percent))
        sets = _candidate_sets(docs, classes, pairs, words, percent, rare)
        found = _verified(sets, percent)
        release(pairs, sets)
        return found

    groups = connected_groups(linked(_pairs_with_pivot(buckets, percent)))
    labelled = _labelled(buckets, groups)
    release(buckets)
    across = linked(_pairs_across_groups(labelled, percent))
    release(labelled, signatures)
    label = lambda side: F.coalesce(F.col(f"g{side}.root"), F.col(side)).alias(side)
    joined = (across.join(groups.alias("ga"), F.col("a") == F.col("ga.node"), "left")
              .join(groups.alias("gb"), F.col("b") == F.col("gb.node"), "left").select(label("a"), label("b")))
    merged = connected_groups(joined)

    rooted = (classes.join(groups, F.col("class_id") == F.col("node"), "left")
              .select("class_id", "first_doc", F.coalesce("root", "class_id").alias("part"))
              .join(merged, F.col("part") == F.col("node"), "left")
              .select("class_id", "first_doc", F.coalesce("root", "part").alias("root")))
    rooted = checkpoint_df(rooted)
    smallest = checkpoint_df(rooted.groupBy("root").agg(F.min("first_doc").alias("component_id")))
    of_class = checkpoint_df(rooted.join(smallest, "root").select("class_id", F.col("root").alias("group_id"), "component_id"))
    return (described.join(of_class, "class_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "class_id", "group_id", "text_key"))


def one_per_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest doc_id.

    Documents without words all stay.  Of rows that repeat both doc_id and text, one stays.
    """
    groups = checkpoint_df(near_copy_groups(docs, words, percent))
    place = F.struct("doc_id", "text_key")
    kept = checkpoint_df(groups.where("group_id is not null").groupBy("group_id").agg(F.min(place).alias("kept")).select("kept.*"))
    wordless = groups.where("group_id is null").select("doc_id", "text_key").distinct()
    rows = groups.groupBy("doc_id", "text_key").agg((F.count("*") > 1).alias("repeated"))
    same = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_key"] == b["text_key"])
    chosen = kept.unionByName(wordless)
    chosen = checkpoint_df(chosen.join(rows, same(chosen, rows), "left").select(
        chosen["doc_id"].alias("kept_doc"), chosen["text_key"].alias("kept_key"), "repeated"))

    def pick(wanted: str) -> DataFrame:
        side = broadcast_if_small(chosen.where(wanted), SMALL_BYTES)
        return docs.join(side, docs["doc_id"].eqNullSafe(side["kept_doc"]) & (F.xxhash64(docs["text"]) == side["kept_key"]), "left_semi")

    return pick("not repeated").unionByName(pick("repeated").dropDuplicates(["doc_id", "text"]))


def _buckets(described: DataFrame) -> DataFrame:
    """Rows (token, class, size n, place) of all tokens that several classes have in their prefixes.

    Each carries the bucket's pivot with its size and place: the class whose prefix has the token earliest.  One
    shuffle of the prefixes finds both.  A group of near copies shares most of its prefix tokens, which spread over
    all tasks, so even a group of a third of all texts adds little to any one of them.
    """
    exploded = described.select("class_id", "n_shingles", F.posexplode("prefix").alias("place", "token"))
    # Three plain numbers a row are shuffled, and the pivot's struct is made after that.
    spot = F.shiftleft(F.col("place").cast("long"), 32).bitwiseOR(F.col("n_shingles"))
    rows = exploded.select("token", "class_id", spot.alias("spot")).repartition("token").select(
        "class_id", F.col("spot").bitwiseAND((1 << 32) - 1).cast("int").alias("n"), F.shiftright("spot", 32).cast("int").alias("place"), "token")
    bucket = Window.partitionBy("token")
    marked = rows.select("*", F.min("class_id").over(bucket).alias("low"), F.max("class_id").over(bucket).alias("high"),
                         F.min(F.struct("place", "class_id", "n")).over(bucket).alias("pivot"))
    return checkpoint_df(marked.where("low < high").drop("low", "high").distinct())


def _may_link(n: str, place: str, other_n: str, other_place: str, percent: int) -> Column:
    """Whether two sets can link whose first shared token stands at these places of their prefixes."""
    most = F.least(F.col(n) - F.col(place), F.col(other_n) - F.col(other_place))
    return 100 * most >= percent * (F.col(n) + F.col(other_n) - most)


def _pairs_with_pivot(buckets: DataFrame, percent: int) -> DataFrame:
    return (buckets.where("class_id <> pivot.class_id").where(_may_link("n", "place", "pivot.n", "pivot.place", percent))
            .select(F.col("pivot.class_id").alias("a"), F.col("class_id").alias("b")).distinct())


def _near_signatures(pairs: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """The pairs whose signatures and profiles differ by no more than linked sets of their sizes can differ in tokens."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, 256).astype(np.int16) for i in (3, 4))
            keep = (100 + percent) * np.abs(x - y).sum(axis=1, dtype=np.int64) <= (100 - percent) * batch.column(2).to_numpy()
            yield batch.select([0, 1]).filter(pa.array(keep))

    a, b = (signatures.drop("profile").alias(side) for side in "xy")
    bits = sum((F.bit_count(F.col(f"x.{s}").bitwiseXOR(F.col(f"y.{s}"))) for s in SIGNATURE), F.lit(0))
    size = F.col("x.n") + F.col("y.n")
    even = (pairs.join(a, F.col("a") == F.col("x.class_id")).join(b, F.col("b") == F.col("y.class_id"))
            .where((100 + percent) * bits <= (100 - percent) * size).select("a", "b", size.alias("size")))
    of = lambda side: signatures.select(F.col("class_id").alias(side), F.col("profile").alias(f"profile_{side}"))
    return (even.join(of("a"), "a").join(of("b"), "b").select("a", "b", "size", "profile_a", "profile_b")
            .mapInArrow(near, "a long, b long"))


def pack_set(tokens: np.ndarray, second: np.ndarray) -> bytes:
    """A set as six bytes per token, those of its second-order prefix first.

    48 bits tell the tokens of two sets apart as well as 64 do: two sets of 300 tokens hold a chance match once in three
    billion pairs, and it counts only where their similarity is right at the threshold.
    """
    ordered = np.concatenate([second, np.setdiff1d(tokens, second, assume_unique=True)])
    return (ordered >> np.uint64(16)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpack_set(packed: bytes) -> np.ndarray:
    narrow = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    wide = np.zeros((len(narrow), 8), np.uint8)
    wide[:, :6] = narrow
    return wide.view("<u8").ravel()


def _common(x: np.ndarray, y: np.ndarray) -> int:
    """The number of tokens that two sets share."""
    both = np.concatenate([x, y])
    both.sort()
    return int(np.count_nonzero(both[1:] == both[:-1]))


def _candidate_sets(docs: DataFrame, classes: DataFrame, pairs: DataFrame, words: int, percent: int, rare: Broadcast) -> DataFrame:
    """The packed set of every class in ``pairs``, from one document of each.

    Each set names in ``centres`` the classes ``a`` whose sets it must meet as their ``b``, and in ``centre`` its own class
    if others must meet it.  So a set moves once per pair, and a centre's once for all of its pairs.
    """

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, packed = [], []
            for row, tokens, grades in _sets(batch, words, rare.value):
                rows.append(row)
                packed.append(pack_set(tokens, prefixes(tokens, grades, percent)[1]))
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("class_id").take(at), batch.column("centre").take(at), batch.column("centres").take(at),
                 pa.array(packed, pa.binary())], ["class_id", "centre", "centres", "tokens"])

    wanted = (pairs.select(F.explode(F.array(F.struct(F.col("a").alias("class_id"), F.col("a").alias("centre"), F.lit(None).cast("long").alias("of")),
                                             F.struct(F.col("b").alias("class_id"), F.lit(None).cast("long").alias("centre"), F.col("a").alias("of")))).alias("w"))
              .groupBy("w.class_id").agg(F.max("w.centre").alias("centre"), F.collect_set("w.of").alias("centres")))
    chosen = checkpoint_df(classes.join(wanted, "class_id").select("member.*", "class_id", "centre", "centres"))
    side = broadcast_if_small(chosen, SMALL_BYTES)
    found = (docs.join(side, docs["doc_id"].eqNullSafe(side["doc_id"]) & (docs["text_key"] == side["text_key"]))
             .select("text", "class_id", "centre", "centres"))
    sets = checkpoint_df(found.mapInArrow(full, "class_id long, centre long, centres array<long>, tokens binary"))
    release(chosen)
    return sets


def _verified(sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that meet under the second order too and whose sets are similar enough."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = unpack_set(x.as_buffer()), unpack_set(y.as_buffer())
                meet = _common(x[: prefix_length(len(x), percent)], y[: prefix_length(len(y), percent)])
                common = _common(x, y) if meet else 0
                keep.append(meet > 0 and 100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    centres = sets.where("centre is not null").select(F.col("centre").alias("a"), F.col("tokens").alias("tokens_a"))
    members = sets.select(F.explode("centres").alias("a"), F.col("class_id").alias("b"), F.col("tokens").alias("tokens_b"))
    return checkpoint_df(members.join(centres, "a").select("a", "b", "tokens_a", "tokens_b").mapInArrow(similar, "a long, b long"))


def _labelled(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of each bucket, without its pivot, with their group and the pivot's."""
    return checkpoint_df(
        buckets.join(groups.alias("own"), F.col("class_id") == F.col("own.node"), "left")
        .join(groups.alias("main"), F.col("pivot.class_id") == F.col("main.node"), "left")
        .where(F.col("class_id") != F.col("pivot.class_id"))
        .select("token", "class_id", "n", "place", F.coalesce("own.root", "class_id").alias("label"),
                F.coalesce("main.root", "pivot.class_id").alias("main_label")))


def _pairs_across_groups(labelled: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups that share a prefix token, but for those with a pivot."""
    outside = labelled.where("label <> main_label").select(
        "token", *(F.col(c).alias(f"x_{c}") for c in ("class_id", "n", "place", "label")))
    return (outside.join(labelled, "token").where("x_label <> label")
            .where("label = main_label or x_class_id < class_id")
            .where(_may_link("x_n", "x_place", "n", "place", percent))
            .select(F.least("x_class_id", "class_id").alias("a"), F.greatest("x_class_id", "class_id").alias("b")).distinct())
