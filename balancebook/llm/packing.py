"""Packs tokenised documents into as few fixed-length sequences as possible, by a grouping genetic algorithm.

Only documents longer than a sequence are cut, into full pieces and a rest.  Full
pieces need no search.  The others are dealt evenly to shards, and several islands
evolve packings of each shard: crossover puts whole well-filled sequences of one
parent into the other, removes what they duplicate, and best-fits the displaced
pieces.  Between two epochs every island's elite migrates to the next island, and at
the end the best island of a shard wins.

NULL and empty texts are documents of one token, the end mark.  Repeated rows are
packed each on their own.  An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from balancebook.llm.tokens import Vocabulary, WordTokenizer
from balancebook.session import checkpoint_df

Packing = list[list[int]]
SHARD_PIECES = 4096
ISLANDS = 3
END_MARK = np.zeros(1, "<u4").tobytes()


class OpenBins:
    """A packing under construction, with its sequences found by free space."""

    def __init__(self, lengths: list[int], capacity: int, bins: Packing):
        self.lengths, self.capacity, self.bins = lengths, capacity, bins
        self.by_space: dict[int, list[int]] = {}
        self.spaces = 0  # bit n: some sequence has n tokens free
        for i, own in enumerate(bins):
            self._file(i, capacity - sum([lengths[x] for x in own]))

    def _file(self, number: int, space: int) -> None:
        if space:
            self.by_space.setdefault(space, []).append(number)
            self.spaces |= 1 << space

    def best_fit(self, pieces: list[int]) -> Packing:
        """Put pieces, longest first, where least space stays free; open new sequences where none fits."""
        for piece in sorted(pieces, key=self.lengths.__getitem__, reverse=True):
            length = self.lengths[piece]
            if fitting := self.spaces >> length:
                space = length + (fitting & -fitting).bit_length() - 1
                number = self.by_space[space].pop()
                if not self.by_space[space]:
                    self.spaces ^= 1 << space
                self.bins[number].append(piece)
            else:
                space, number = self.capacity, len(self.bins)
                self.bins.append([piece])
            self._file(number, space - length)
        return self.bins


def crossover(lengths: list[int], capacity: int, receiver: Packing, donor: Packing, rng: np.random.Generator) -> Packing:
    """The receiver with a random part of the donor's best-filled sequences, and its own worst ones taken apart."""
    filled = np.array([sum([lengths[x] for x in own]) for own in donor])
    best = np.argsort(-filled, kind="stable")[: max(len(donor) // 2, 1)]
    injected = [donor[i] for i in best[rng.random(len(best)) < 0.3]]
    taken = {x for own in injected for x in own}
    kept, displaced = [list(own) for own in injected], []
    spare = np.array([capacity - sum([lengths[x] for x in own]) for own in receiver])
    worst = set(np.argsort(-spare, kind="stable")[: 2 + len(receiver) // 50].tolist())
    for i, own in enumerate(receiver):
        if i in worst or not taken.isdisjoint(own):
            displaced += [x for x in own if x not in taken]
        else:
            kept.append(list(own))
    return OpenBins(lengths, capacity, kept).best_fit(displaced)


def cost(lengths: list[int], packing: Packing) -> tuple[int, int]:
    """Fewer sequences first, then more uneven ones, which leave larger gaps to fill."""
    return len(packing), -sum([sum([lengths[x] for x in own]) ** 2 for own in packing])


def evolve(lengths: list[int], capacity: int, population: list[Packing], rng: np.random.Generator, generations: int) -> Packing:
    """The best packing after some generations; it stops early at the least possible number of sequences."""
    least = -(-sum(lengths) // capacity)
    ranked = sorted(((cost(lengths, p), i, p) for i, p in enumerate(population)))
    for n in range(generations):
        if ranked[0][0][0] <= least:
            break
        a, b = rng.permutation(len(ranked))[:2] if len(ranked) > 1 else (0, 0)
        child = crossover(lengths, capacity, ranked[a][2], ranked[b][2], rng)
        ranked = sorted([*ranked, (cost(lengths, child), len(population) + n, child)])[: max(len(population), 2)]
    return ranked[0][2]


def first_packing(lengths: list[int], capacity: int, rng: np.random.Generator, noise: float) -> Packing:
    """Best fit of the pieces in falling order of length, with some pieces held back to the end."""
    late = rng.random(len(lengths)) < noise
    bins = OpenBins(lengths, capacity, []).best_fit(np.flatnonzero(~late).tolist())
    return OpenBins(lengths, capacity, bins).best_fit(np.flatnonzero(late).tolist())


def _as_packing(numbers: np.ndarray) -> Packing:
    order = np.argsort(numbers, kind="stable")
    return [x.tolist() for x in np.split(order, np.flatnonzero(np.diff(numbers[order])) + 1)]


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """Per piece ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of its little-endian 32-bit ids."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer_path, WordTokenizer))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = vocabulary.value.tokenizer
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column(1)):
                ids = tokenizer.ids(text.as_py() or "") + END_MARK
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    rows.append((row, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            columns = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(columns[0])), pa.array(columns[1], pa.int32()),
                                              *(pa.array(c) for c in columns[2:])], ["doc_id", "piece", "start", "length", "ids_crc32"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, generations: int = 12) -> DataFrame:
    """Per piece its document's part (see ``tokenized_pieces``) and its ``sequence_id`` and ``offset`` there."""
    pieces = checkpoint_df(tokenized_pieces(docs, tokenizer_path, capacity).withColumn("item", F.monotonically_increasing_id()))
    partial = pieces.where(F.col("length") < capacity)
    shards = -(-partial.count() // SHARD_PIECES) or 1
    items = (partial.select("item", F.col("length").cast("int").alias("length"), F.pmod(F.xxhash64("item"), F.lit(shards)).alias("shard"))
             .withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1)))))
    packed = "shard long, island int, item long, length int, bin int"

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("item", ignore_index=True)
        rng, lengths = np.random.default_rng([int(rows["shard"][0]), int(rows["island"][0])]), rows["length"].tolist()
        start = [first_packing(lengths, capacity, rng, noise) for noise in (0.0 if rows["island"][0] == 0 else 0.05, 0.1, 0.2)]
        return _with_bins(rows, evolve(lengths, capacity, start, rng, generations))

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["migrant", "item"], ignore_index=True)
        own = rows[~rows["migrant"]].reset_index(drop=True)
        rng, lengths = np.random.default_rng([int(own["shard"][0]), int(own["island"][0]), 1]), own["length"].tolist()
        parents = [_as_packing(part["bin"].to_numpy()) for _, part in rows.groupby("migrant")]
        return _with_bins(own, evolve(lengths, capacity, parents, rng, generations))

    elites = checkpoint_df(items.groupBy("shard", "island").applyInPandas(settle, packed))
    migrants = elites.withColumn("island", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).cast("int")).withColumn("migrant", F.lit(True))
    final = checkpoint_df(elites.withColumn("migrant", F.lit(False)).unionByName(migrants).groupBy("shard", "island").applyInPandas(meet, packed))
    best = (final.groupBy("shard", "island").agg(F.max("bin").alias("bins")).groupBy("shard").agg(F.min(F.struct("bins", "island")).alias("best"))
            .select("shard", F.col("best.island").alias("island")))
    inside = Window.partitionBy("shard", "bin").orderBy("item").rowsBetween(Window.unboundedPreceding, -1)
    placed = (final.join(best, ["shard", "island"]).withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0)))
              .select("item", (F.col("shard") * (1 << 20) + F.col("bin")).alias("sequence_id"), "offset"))
    return pieces.join(placed, "item", "left").select(
        "doc_id", "piece", "start", "length", "ids_crc32", F.coalesce("sequence_id", -1 - F.col("item")).alias("sequence_id"),
        F.coalesce("offset", F.lit(0)).cast("long").alias("offset"))


def _with_bins(rows: pd.DataFrame, packing: Packing) -> pd.DataFrame:
    numbers = np.empty(len(rows), np.int32)
    for number, own in enumerate(packing):
        numbers[own] = number
    return rows.assign(bin=numbers)[["shard", "island", "item", "length", "bin"]]
