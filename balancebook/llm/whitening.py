"""Whitens embeddings: rotates them to uncorrelated directions of equal spread, with distributed block matrices.

Entries are put on a grid first, so that sums over any number of vectors are exact and the same
for every partitioning.  Each distinct vector counts once in the fit.  Centred vectors become the
indexed rows of a ``BlockMatrix``; its transpose times itself is the scatter matrix, as wide as a
vector, whose eigenvectors are found locally.  A second block product projects all rows on them.

Vectors that are NULL, or hold an entry that is NULL, not finite or beyond the grid's range, take
no part; nor do vectors of another length than most have (the longest, if lengths are equally
common).  Repeated rows and ids stay, each with the same numbers.  Directions without spread are
left out, so a table that holds a single distinct vector, or none, gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancebook.operators.joins import broadcast_if_small
from balancebook.session import checkpoint_df, release

ROWS_PER_BLOCK = 1024
#: Grid places beyond this take no part; sums over millions of such entries still fit a long.
_MOST = float(1 << 40)
_POSITION_BITS = 33  # monotonically_increasing_id keeps a row's place in its partition in the low bits
_OUTPUT = "{id} {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, components: int = 16, steps: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per vector and component, from the one of largest spread on, the vector's coordinate on it.

    Columns: the id; ``component`` from 1; ``n``, the number of distinct vectors; ``deviation``, the squared distance of n
    times the vector from the sum of all, in grid steps (NULL if it doesn't fit a long); ``whitened``, the coordinate;
    ``explained``, the component's share of the total variance; ``identity_error``, the largest difference between the
    coordinates' covariance and the identity matrix.
    """
    spark = vectors.sparkSession
    place = lambda c: F.floor(c.cast("double") * steps)
    broken = lambda c: c.isNull() | F.isnan(c) | (F.abs(c.cast("double") * steps) > _MOST)
    usable = vectors.where(F.col(vector_col).isNotNull() & ~F.coalesce(F.exists(vector_col, broken), F.lit(False)))
    listed = checkpoint_df(usable.select(id_col, F.size(vector_col).alias("width"), F.transform(vector_col, place).alias("x")))
    common = listed.where("width > 0").groupBy("width").count().orderBy(F.desc("count"), F.desc("width")).first()
    kind = vectors.schema[id_col].dataType.simpleString()
    nothing = spark.createDataFrame([], _OUTPUT.format(id=id_col, kind=kind))
    if common is None:
        return nothing

    listed_alike = listed.where(F.col("width") == common.width)
    distinct = checkpoint_df(listed_alike.select("x").distinct().withColumn("at", F.monotonically_increasing_id()))
    sums = (distinct.select(F.shiftright("at", _POSITION_BITS).alias("part"), F.posexplode("x"))
            .groupBy("pos").agg(F.sum("col").alias("total"), F.count("*").alias("n"), F.max("part").alias("last"))
            .orderBy("pos").collect())  # one row per dimension
    n, parts = sums[0].n, max(row.last for row in sums) + 1
    offset, deviation, centred = _centred([row.total for row in sums], n)
    # Places in turn from each partition: unique, and without large gaps.
    index = F.col("at").bitwiseAND((1 << _POSITION_BITS) - 1) * parts + F.shiftright("at", _POSITION_BITS)
    fit = distinct.withColumn("offset", offset).select("x", index.alias("index"), deviation.alias("deviation"), centred.alias("centred"))

    matrix = _block_matrix(fit.select("index", "centred"), common.width)
    values, directions = np.linalg.eigh(_scatter(matrix) / n)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > max(values.max(), 0) * common.width * np.finfo(float).eps]
    if not len(order):
        return nothing
    whitening = directions[:, order] / np.sqrt(values[order])
    projected = matrix.multiply(_local_block(spark, whitening))
    error = float(np.abs(_scatter(projected) / n - np.eye(len(order))).max())
    coordinates = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    coordinates = coordinates.select("index", vector_to_array("vector").alias("whitened"))
    of_vector = checkpoint_df(fit.drop("centred").join(coordinates, "index").drop("index"))

    shares = F.lit([float(v) for v in values[order] / values.sum()])
    rows = listed_alike.join(broadcast_if_small(of_vector), "x").select(id_col, "deviation", F.posexplode("whitened").alias("at", "whitened"))
    result = checkpoint_df(rows.select(
        id_col, (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(shares, F.col("at") + 1).alias("explained"), F.lit(error).alias("identity_error")))
    release(listed, distinct, of_vector)
    return result


def _centred(totals: list[int], n: int) -> tuple[Column, Column, Column]:
    """Columns over ``x`` and ``offset``: n times x less the sum of all vectors; its squared length; the offset over n."""
    whole, rest = F.lit([t // n for t in totals]), F.lit([t % n for t in totals])
    steps = F.zip_with("x", whole, lambda v, m: F.try_multiply(v - m, F.lit(n).cast("long")))
    offset = F.zip_with(steps, rest, lambda v, r: F.try_subtract(v, r.cast("long")))
    deviation = F.aggregate("offset", F.lit(0).cast("long"), lambda total, v: F.try_add(total, F.try_multiply(v, v)))
    return offset, deviation, F.transform("offset", lambda v: v / F.lit(float(n)))


def _block_matrix(rows: DataFrame, width: int) -> BlockMatrix:
    """Rows of (index, array of ``width`` doubles) as blocks of full width."""
    vectors = rows.select("index", array_to_vector("centred").alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector")).toBlockMatrix(ROWS_PER_BLOCK, width)


def _local_block(spark, values: np.ndarray) -> BlockMatrix:
    block = ((0, 0), DenseMatrix(*values.shape, values.ravel(order="F")))
    return BlockMatrix(spark.sparkContext.parallelize([block], 1), *values.shape)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose times the matrix.  Blocks are multiplied in many tasks, and only sums of products go to one."""
    turned = matrix.transpose()._java_matrix_wrapper
    splits = matrix._java_matrix_wrapper.call("numRowBlocks")
    splits = max(1, min(splits, 4 * matrix.blocks.ctx.defaultParallelism))
    product = turned.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()
