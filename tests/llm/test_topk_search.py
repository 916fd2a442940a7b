"""Top-k search against a plain inner product over all pairs."""

import math
import random

from pyspark.sql import functions as F

from balancebook.llm.topk_search import top_k


def brute(rows, k):
    vectors = {}
    for key, v in rows:
        if key is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            vectors[key] = min(v, vectors.get(key, v))
    whole = {key: [math.floor(1024 * x) for x in v] for key, v in vectors.items()}
    out = []
    for q in (x for x in whole if x % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), key) for key, v in whole.items() if key != q and len(v) == len(whole[q]))
        out += [(q, i + 1, key, -s) for i, (s, key) in enumerate(scores[:k])]
    return sorted(out)


def test_top_k_equals_all_pairs(spark):
    r = random.Random(3)
    rows = [(i, [r.choice([-0.5, 0.25, r.gauss(0, 0.2)]) for _ in range(12)]) for i in range(700)]
    rows += [(1000 + i, rows[20][1]) for i in range(300)]  # one very common vector
    rows += [(2000, None), (2001, [0.1, None] * 6), (2010, [float("nan")] * 12), (2020, [float("inf")] * 12), (None, rows[0][1]),
             (2030, [0.5, 0.5]), (2031, [0.5, -0.5]), (2040, []), rows[10], rows[10], (11, [0.9] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("extra"))
    out = top_k(table.repartition(3), F.col("vec_id") % 10 == 0, k=10)
    assert sorted(map(tuple, out.collect())) == brute(rows, 10)


def test_fewer_candidates_and_empty_table(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_k(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 1024 * 2048)]
    assert top_k(table.limit(0), F.col("vec_id") == 0).count() == 0
