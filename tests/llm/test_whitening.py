"""Whitened coordinates equal those of a plain eigendecomposition, and odd vectors have a defined result."""

import math

import numpy as np

from balancebook.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def test_same_as_plain_numpy(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).round(2)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[0].tolist(), None) for i in range(400)]  # one vector that half the table holds
    rows += [(1, vectors[5].tolist(), ""), (None, vectors[6].tolist(), "")]
    odd = [None, [], [None] * 6, [1.0] * 5 + [math.nan], [1.0] * 5 + [math.inf], [1e30] + [1.0] * 5, [1.0] * 5]
    table = spark.createDataFrame(rows + [(2000 + i, v, "") for i, v in enumerate(odd)], SCHEMA).repartition(7)
    out = whiten(table, components=4).collect()

    grid = np.floor(np.float32(vectors).astype(float) * 64).astype(np.int64)
    distinct = np.unique(grid, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    found = {}
    for row in out:
        found.setdefault(row.vec_id, {}).setdefault(row.component, []).append(row)
    assert len(out) == 4 * len(rows) and {row.n for row in out} == {n}
    assert max(row.identity_error for row in out) < 1e-9
    for component in range(1, 5):
        value, axis = values[-component], axes[:, -component]
        expected = (distinct.mean(axis=0), axis / math.sqrt(value))
        sign = np.sign(found[0][component][0].whitened * ((grid[0] - expected[0]) @ expected[1]))
        for vec_id in (0, 7, 299, 1399):
            own = grid[vec_id if vec_id < 300 else 0]
            for row in found[vec_id][component]:
                assert row.deviation == int(((n * own - total) ** 2).sum())
                assert math.isclose(row.whitened, sign * ((own - expected[0]) @ expected[1]), abs_tol=1e-9)
                assert math.isclose(row.explained, value / values.sum(), rel_tol=1e-9)
    assert len(found[1][1]) == 2 and len(found[None][1]) == 1


def test_directions_without_spread_are_left_out(spark):
    flat = [(i, [float(i % 5), 3.0, -float(i % 5)], "") for i in range(40)]
    assert {row.component for row in whiten(spark.createDataFrame(flat, SCHEMA)).collect()} == {1}
    assert whiten(spark.createDataFrame(flat[:1] * 3, SCHEMA)).count() == 0
    empty = whiten(spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0 and empty.columns[0] == "vec_id"
