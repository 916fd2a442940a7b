"""Source-order primitives: first row per key, ids in order, unique-in-order acceptance.

Source order is a total order over raw rows (``source_file`` then ``row_num``).
None of these operators moves a whole table into one task: first-per-key is a
grouped aggregate with map-side partial aggregation (a hot key costs one small
buffer per task, not one huge group), and ids in order use range partitioning
plus per-partition offsets instead of an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from ..schema import SOURCE_ORDER
from .joins import broadcast_if_small
from ..session import checkpoint_df

_ROW_BITS = 40  # a source position keeps the row number in its low 40 bits
_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def order_struct(order: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def first_per_key(df: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """Keep the earliest row per key in ``order``; NULL keys are one key.

    Implemented as ``groupBy(keys).agg(min_by(row, order))``: Spark combines
    per task before the shuffle, so a key holding a third of the rows sends one
    row per task across the network.
    """
    order = order or SOURCE_ORDER
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in rest]), order_struct(order)).alias("_first")
    )
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in rest]).select(*df.columns)


def with_position(df: DataFrame, out: str = "position") -> tuple[DataFrame, DataFrame]:
    """Add each row's source position as one number, file number and row number; also return the files' numbers.

    A number orders rows like ``source_file``, then ``row_num``, and lets Spark pick first rows in a hash aggregate,
    which a struct or string doesn't.  ``files`` has one row per file: ``source_file`` and ``file_number``.
    """
    names = df.select("source_file").where("source_file is not null").distinct()
    files = names.select("source_file", F.row_number().over(Window.orderBy("source_file")).cast("long").alias("file_number"))
    numbered = df.join(broadcast_if_small(files), "source_file", "left")
    place = F.shiftleft(F.coalesce("file_number", F.lit(0).cast("long")), _ROW_BITS) + F.coalesce("row_num", F.lit(0))
    return numbered.withColumn(out, place).drop("file_number"), files


def source_of_position(df: DataFrame, files: DataFrame, position: str = "position") -> DataFrame:
    """Put ``source_file`` and ``row_num`` back in place of the position."""
    split = df.withColumn("file_number", F.shiftright(position, _ROW_BITS)).withColumn("row_num", F.col(position).bitwiseAND((1 << _ROW_BITS) - 1))
    return split.join(broadcast_if_small(files), "file_number", "left").drop("file_number", position)


def number_within_groups(df: DataFrame, group: str, order: str, out: str = "id", start: Column | int = 0) -> DataFrame:
    """Number rows 1, 2, 3, … (plus ``start``) by ``group``, then ``order``, with one shuffle and nothing written.

    For groups that a task can sort, of which there are few enough for one task to add up their sizes.
    """
    sizes = df.groupBy(group).agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(group, F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(group).orderBy(order))
    first = start if isinstance(start, Column) else F.lit(start)
    return df.withColumn("_place", place).join(broadcast_if_small(offsets), group).withColumn(
        out, (first + F.col("_before") + F.col("_place")).cast("long")).drop("_place", "_before")


def number_in_order(
    df: DataFrame, order: list[str], out: str = "id", start: Column | int = 0, partitions: int | None = None
) -> DataFrame:
    """Number rows 1, 2, 3, … (plus ``start``) in ``order``, without a global window.

    Rows are range-partitioned on the order and sorted inside each partition;
    ``monotonically_increasing_id`` then gives (partition, position).  The
    per-partition counts (one row per partition, so a proven small table) are
    turned into offsets and broadcast back.  The positioned rows are written
    once to the shared checkpoint folder so both uses see one partitioning.
    ``order`` must be a total order for the numbering to be reproducible.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    ranged = (
        df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order])
        .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order])
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _POS_BITS))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)))
    )
    # Counts and positions must come from the same partitioning.  Two uses of a
    # lazy range shuffle are planned as two exchanges (column pruning differs),
    # each sampling its own boundaries, so the positions are materialised once.
    ranged = checkpoint_df(ranged)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    numbered = ranged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(out, (start_col + F.col("_off") + F.col("_pos") + 1).cast("long")).drop(
        "_mid", "_part", "_pos", "_off"
    )


def accept_unique_in_order(
    df: DataFrame,
    keys: list[list[str]],
    order: list[str],
    eligible: Column,
    reasons_col: str = "unique_violations",
) -> DataFrame:
    """Apply unique rules in source order.

    A row for which ``eligible`` holds is accepted unless an *accepted* earlier
    row has the same non-NULL value of some key; rejected rows list the keys
    they break in ``reasons_col``.  Ineligible rows get an empty list.

    With one key this is "first eligible row per value".  With several keys a
    row rejected on one key must not block later rows on another, so the
    decision is a fixpoint: each round accepts every undecided row that is the
    earliest non-rejected holder of all its key values, then rejects undecided
    rows that share a value with an earlier accepted row.  Every round decides
    at least the earliest undecided row; in practice one or two rounds suffice.
    Lineage is cut between rounds by writing the state to the shared folder.
    When no row shares values on two keys at once the keys are independent
    and one pass per key decides everything, without rounds.
    """
    names = ["_".join(k) for k in keys]
    base = df.withColumn("_ord", order_struct(order)).withColumn("_elig", F.coalesce(eligible, F.lit(False)))
    # 0 undecided, 1 accepted, 2 rejected, 3 not eligible
    state = base.withColumn("_st", F.when(F.col("_elig"), F.lit(0)).otherwise(F.lit(3)))

    def key_ok(k: list[str]) -> Column:
        return _all([F.col(c).isNotNull() for c in k])

    def earliest(st: DataFrame, k: list[str], name: str, alive: Column) -> DataFrame:
        # One row per key value; broadcast when checked small, so a value held
        # by many rows is not shuffled into one join task.
        firsts = st.where(alive & key_ok(k)).groupBy(*k).agg(F.min("_ord").alias(f"_first_{name}"))
        return st.join(broadcast_if_small(firsts), on=k, how="left")

    if len(keys) == 1:
        k, name = keys[0], names[0]
        st = earliest(state, k, name, F.col("_st") == 0)
        bad = key_ok(k) & (F.col("_st") == 0) & (F.col("_ord") > F.col(f"_first_{name}"))
        out = st.withColumn(reasons_col, F.when(bad, F.array(F.lit(f"{name}_unique"))).otherwise(F.array()))
        return out.drop("_ord", "_elig", "_st", f"_first_{name}")

    # Count, per key, how many eligible rows hold each value.  When no row
    # collides on more than one key, a rejected row can never free a value of
    # another key, so "first eligible row per value", key by key, is exact.
    counted = state
    for k, name in zip(keys, names):
        counts = state.where((F.col("_st") == 0) & key_ok(k)).groupBy(*k).agg(F.count(F.lit(1)).alias(f"_n_{name}"))
        counted = counted.join(broadcast_if_small(counts), on=k, how="left")
    shared = sum(F.when(F.col(f"_n_{name}") > 1, 1).otherwise(0) for name in names)
    seen = Observation()
    state = checkpoint_df(counted.withColumn("_shared", shared).observe(
        seen, F.max("_shared").alias("most"))).drop(*[f"_n_{n}" for n in names])
    most = seen.get["most"] or 0
    if most == 0:  # no value is held twice: nothing breaks a unique rule
        out = state.withColumn(reasons_col, F.array().cast("array<string>"))
        return out.drop("_ord", "_elig", "_st", "_shared")
    if most == 1:
        st = state
        for k, name in zip(keys, names):
            st = earliest(st, k, name, F.col("_st") == 0)
        reasons = F.array_compact(F.array(*[
            F.when((F.col("_st") == 0) & key_ok(k) & (F.col("_ord") > F.col(f"_first_{name}")),
                   F.lit(f"{name}_unique"))
            for k, name in zip(keys, names)
        ]))
        out = st.withColumn(reasons_col, reasons)
        return out.drop("_ord", "_elig", "_st", "_shared", *[f"_first_{n}" for n in names])
    state = state.drop("_shared")

    # Otherwise decide by fixpoint; the candidates are already materialised.
    while True:
        st = state
        for k, name in zip(keys, names):
            st = earliest(st, k, name, F.col("_st").isin(0, 1))
        first_all = _all([
            ~key_ok(k) | (F.col("_ord") == F.col(f"_first_{name}")) for k, name in zip(keys, names)
        ])
        st = st.withColumn("_st", F.when((F.col("_st") == 0) & first_all, F.lit(1)).otherwise(F.col("_st")))
        st = st.drop(*[f"_first_{n}" for n in names])
        for k, name in zip(keys, names):
            st = earliest(st, k, name, F.col("_st") == 1)
        blocked = _any([
            key_ok(k) & (F.col("_ord") > F.col(f"_first_{name}")) for k, name in zip(keys, names)
        ])
        st = st.withColumn("_st", F.when((F.col("_st") == 0) & blocked, F.lit(2)).otherwise(F.col("_st")))
        # The undecided count is observed while the round is written: no extra job.
        seen = Observation()
        state = checkpoint_df(st.drop(*[f"_first_{n}" for n in names]).observe(
            seen, F.count_if(F.col("_st") == 0).alias("undecided")))
        if seen.get["undecided"] == 0:
            break

    st = state
    for k, name in zip(keys, names):
        st = earliest(st, k, name, F.col("_st") == 1)
    reasons = F.array_compact(F.array(*[
        F.when((F.col("_st") == 2) & key_ok(k) & (F.col("_ord") > F.col(f"_first_{name}")), F.lit(f"{name}_unique"))
        for k, name in zip(keys, names)
    ]))
    out = st.withColumn(reasons_col, reasons)
    return out.drop("_ord", "_elig", "_st", *[f"_first_{n}" for n in names])


def _all(cs: list[Column]) -> Column:
    out = cs[0]
    for c in cs[1:]:
        out = out & c
    return out


def _any(cs: list[Column]) -> Column:
    out = cs[0]
    for c in cs[1:]:
        out = out | c
    return out
