"""Size-checked broadcasts."""

from balancebook.operators.joins import broadcast_if_small, estimated_bytes


def test_only_a_small_side_is_sent_to_every_task(spark, tmp_path):
    spark.range(1000).write.parquet(f"{tmp_path}/small")
    small = spark.read.parquet(f"{tmp_path}/small")
    size = estimated_bytes(small)
    assert 1000 < size < 100_000
    marked = lambda limit: "strategy=broadcast" in broadcast_if_small(small, limit)._jdf.queryExecution().analyzed().toString()
    assert marked(size) and not marked(size - 1)
