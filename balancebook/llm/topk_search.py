"""Exact top-k search by sequential reads of sorted lists, without random access.

Vectors are quantised to integers and packed into blocks.  In each block every
component has its values in sorted order.  A query reads all lists in step, from
the end that raises its score.  At any depth, what is read bounds every vector's
score: an unread component is at best the list's frontier value and at worst its
far end.  Reading stops as soon as few vectors can still reach the k-th best lower
bound; their scores are then resolved exactly.

NULL vectors and vectors with NULL or non-finite components take no part.  Rows
that repeat a vec_id count once, with the smallest of their vectors.  Vectors of
another length than the query's are no candidates.  Ties go to the smaller vec_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_VECTORS, BLOCK_QUERIES = 4096, 512
#: Shares of the lists that are read before the bounds are compared again.
DEPTHS = (0.25, 0.5, 0.75)


def _pack(size: int, scale: int):
    """Pack (vec_id, embedding) rows into blocks of up to ``size`` quantised vectors of equal length."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def row(width: int) -> pa.RecordBatch:
            ids, values = (np.concatenate(x) for x in zip(*held.pop(width), strict=True))
            return pa.RecordBatch.from_arrays([pa.array([width], pa.int32()), pa.array([ids.tobytes()]), pa.array([values.tobytes()])],
                                              ["width", "ids", "vectors"])

        for batch in batches:
            lengths = np.diff(np.asarray(batch.column(1).offsets))
            values = np.floor(scale * batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int64)
            ids, at = batch.column(0).to_numpy(), np.concatenate([[0], np.cumsum(lengths)])
            for width in np.unique(lengths[lengths > 0]).tolist():
                rows = np.flatnonzero(lengths == width)
                for part in np.array_split(rows, -(-len(rows) // size)):
                    held.setdefault(width, []).append((ids[part], values[at[part][:, None] + np.arange(width)]))
                    if sum(len(x) for x, _ in held[width]) >= size:
                        yield row(width)
        for width in list(held):
            yield row(width)

    return pack


def bounded_top(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query its best ``k`` rows of the block, as (query, row numbers, scores); ``own`` are the queries' ids."""
    values = vectors.astype(np.float64)
    lists = np.sort(values, axis=0)
    low, high = lists[0], lists[-1]
    up, down = np.maximum(queries, 0).astype(np.float64), np.minimum(queries, 0).astype(np.float64)
    rounding = 1e-12 * (np.abs(queries).astype(np.float64) @ np.maximum(np.abs(low), np.abs(high)))
    open_queries, left = np.arange(len(queries)), {}
    for depth in (*DEPTHS, 1.0):
        if not len(open_queries):
            break
        read = min(int(depth * len(lists)), len(lists) - 1)
        top, bottom = lists[len(lists) - 1 - read], lists[read]  # the frontier when reading downwards, and upwards
        best = up[open_queries] @ np.maximum(values, top).T + down[open_queries] @ np.minimum(values, bottom).T
        worst = up[open_queries] @ np.where(values >= top, values, low).T + down[open_queries] @ np.where(values <= bottom, values, high).T
        worst[own[open_queries][:, None] == ids[None, :]] = -np.inf
        reached = np.partition(worst, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(open_queries), -np.inf)
        able = best >= (reached - rounding[open_queries])[:, None]
        done = (able.sum(axis=1) <= max(8 * k, len(ids) // 32)) | (depth == 1.0)
        left |= {int(q): np.flatnonzero(a) for q, a in zip(open_queries[done], able[done], strict=True)}
        open_queries = open_queries[~done]
    for q, rows in left.items():
        rows = rows[ids[rows] != own[q]]
        scores = vectors[rows] @ queries[q]
        order = np.lexsort((ids[rows], -scores))[:k]
        yield q, rows[order], scores[order]


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """For each query row its ``k`` highest inner products: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` selects the queries among them.  All queries meet all
    vectors, block by block.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.where("vec_id is not null and embedding is not null").select("vec_id", "embedding").where(finite)
              .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    queries = usable.where(is_query)
    n, m = usable.count(), queries.count()
    schema = "width int, ids binary, vectors binary"
    blocks = usable.coalesce(-(-n // BLOCK_VECTORS) or 1).mapInArrow(_pack(BLOCK_VECTORS, scale), schema)
    asked = (queries.coalesce(-(-m // BLOCK_QUERIES) or 1).mapInArrow(_pack(BLOCK_QUERIES, scale), schema)
             .select(F.col("width").alias("asked_width"), F.col("ids").alias("asked_ids"), F.col("vectors").alias("asked")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if row["width"] != row["asked_width"]:
                    continue
                ids, own = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["asked_ids"], np.int64)
                block, asked = (np.frombuffer(row[x], np.int64).reshape(-1, row["width"]) for x in ("vectors", "asked"))
                found = [(np.full(len(rows), own[q]), ids[rows], scores) for q, rows, scores in bounded_top(asked, own, block, ids, k)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*found, strict=True)],
                                                     ["query_id", "vec_id", "score"])

    pairs = blocks.crossJoin(asked)
    best = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
