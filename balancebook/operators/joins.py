"""Dimension joins with a checked broadcast.

A side is broadcast only when Catalyst's size estimate for it (from file sizes
and column statistics, computed at planning time without running a job) is
under ``max_bytes``.  Above that, or when no estimate is available, the join is
left to the planner and adaptive execution, which re-plans it from measured
shuffle sizes at run time (and splits skewed partitions of a sort-merge join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Estimates are sizes of compressed files, which take several times as much in memory.
DEFAULT_BROADCAST_BYTES = 16 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's optimized-plan size estimate, or None when it cannot be read."""
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        return int(str(stats.sizeInBytes()))
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its estimated size is known and under ``max_bytes``."""
    size = estimated_bytes(df)
    if size is not None and size <= max_bytes:
        return F.broadcast(df)
    return df


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "inner",
                   max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension only if it is checked small."""
    return fact.join(broadcast_if_small(dim, max_bytes), on=on, how=how)
