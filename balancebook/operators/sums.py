"""Sums and means that don't depend on the order of rows, for any finite doubles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .joins import broadcast_if_small

#: Values up to ten to this power are added as they are; groups with larger ones are scaled down first.
_WHOLE_DIGITS = 17


def exact_sums(df: DataFrame, keys: list[str], cols: list[str], *others: Column) -> DataFrame:
    """Per distinct ``keys`` (NULL counts as a value): ``<col>_sum``, ``<col>_mean`` and ``<col>_n``, and other aggregates.

    Values are added as decimals, so the result is the same for every partitioning.  Ten decimals are kept up
    to 1e17; in a group with a larger value, 27 digits from that value's first.  NULLs are left out; without
    any value, sum and mean are NULL and the count is 0.
    """
    peaks = df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(
        *[F.max(F.abs(c)).alias(f"_peak{i}") for i, c in enumerate(cols)])
    exponent = lambda i: F.greatest(F.lit(0), F.ceil(F.log10(f"_peak{i}")) - _WHOLE_DIGITS)
    units = peaks.select(*[f"_k{i}" for i in range(len(keys))],
                         *[F.pow(F.lit(10.0), exponent(i)).alias(f"_unit{i}") for i in range(len(cols))])
    same = F.lit(True)
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    totals = df.join(broadcast_if_small(units), same).groupBy(*keys).agg(
        *[F.sum((F.col(c) / F.col(f"_unit{i}")).cast("decimal(38,10)")).alias(f"_total{i}") for i, c in enumerate(cols)],
        *[F.max(f"_unit{i}").alias(f"_unit{i}") for i in range(len(cols))],
        *[F.count(c).alias(f"{c}_n") for c in cols], *others)
    values = []
    for i, c in enumerate(cols):
        mean = F.try_divide(F.col(f"_total{i}"), F.col(f"{c}_n"))
        values += [(F.col(f"_total{i}").cast("double") * F.col(f"_unit{i}")).alias(f"{c}_sum"),
                   (mean.cast("double") * F.col(f"_unit{i}")).alias(f"{c}_mean")]
    return totals.select(*[c for c in totals.columns if not c.startswith("_")], *values)
