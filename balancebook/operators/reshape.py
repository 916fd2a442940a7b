"""Reshape and conform operators: header mapping, year unpivot, key lookup, projection."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import clean_fiscal_year, ticker_expr
from ..schema import Table
from .joins import join_dimension


def map_labels(label: Column, mapping: dict[str, str]) -> Column:
    """Exact, case-sensitive lookup of ``label`` in ``mapping``; anything else is NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), label)


def rename_headers(df: DataFrame, label_col: str, mapping: dict[str, str], out: str = "target") -> DataFrame:
    """Add ``out``: the target column a source label maps to, exactly; unknown labels give NULL."""
    return df.withColumn(out, map_labels(F.col(label_col), mapping))


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename source headers to target names; when two headers share a target the first non-NULL wins."""
    targets: dict[str, list[str]] = {}
    for c in df.columns:
        targets.setdefault(mapping.get(c, c), []).append(c)
    return df.select(*[
        (F.col(f"`{srcs[0]}`") if len(srcs) == 1 else F.coalesce(*[F.col(f"`{s}`") for s in srcs])).alias(t)
        for t, srcs in targets.items()
    ])


@lru_cache(maxsize=256)
def _years_of(spark: SparkSession, headers: tuple[str, ...]) -> tuple[tuple[str, int], ...]:
    # Header names are schema metadata, a handful of strings: parse them with the
    # same Spark expression used for cells so both agree exactly.
    df = spark.createDataFrame([(h,) for h in headers], "header string")
    rows = clean_fiscal_year(df, "header", "year").collect()
    return tuple((r.header, r.year) for r in rows if r.year is not None)


def year_columns(df: DataFrame) -> dict[str, int]:
    """Every header that the fiscal-year cleaner accepts, mapped to its year (``fy15`` → 2015)."""
    found = dict(_years_of(df.sparkSession, tuple(df.columns)))
    return {c: found[c] for c in df.columns if c in found}


def unpivot_years(df: DataFrame, ids: list[str], value_col: str = "value") -> DataFrame:
    """Wide to long: one row per source row and year column, empty cells kept.

    Raises ``ValueError`` when the sheet has no year column.
    """
    years = year_columns(df)
    if not years:
        raise ValueError("No year columns")
    cols = list(years)
    long = df.select(*ids, *[F.col(f"`{c}`").cast("string").alias(c) for c in cols]).unpivot(
        ids, cols, "_year_header", value_col
    )
    year = map_labels(F.col("_year_header"), {c: str(y) for c, y in years.items()}).cast("int")
    return long.withColumn("year", year).select(*ids, "year", value_col)


def ticker_column(df: DataFrame) -> str:
    """The first header that is not a year and contains ``ticker`` in any case."""
    years = year_columns(df)
    for c in df.columns:
        if c not in years and "ticker" in c.lower():
            return c
    raise ValueError("No ticker column")


def resolve_company_id(df: DataFrame, companies: DataFrame, out_ticker: str = "ticker") -> DataFrame:
    """Clean the sheet's ticker and look up ``company_id``; unknown or NULL gives NULL.

    ``companies`` needs ``ticker`` and ``company_id``; it is a dimension, joined
    with a size-checked broadcast.
    """
    src = ticker_column(df)
    keyed = df.withColumn("_ticker_clean", ticker_expr(F.col(f"`{src}`")))
    if src == out_ticker:
        keyed = keyed.drop(src)
    dim = companies.select(F.col("ticker").alias("_ticker_clean"), "company_id")
    joined = join_dimension(keyed, dim, on="_ticker_clean", how="left")
    return joined.withColumnRenamed("_ticker_clean", out_ticker)


def drop_incomplete(df: DataFrame, required: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (kept, dropped) on a NULL in any required column."""
    complete = F.lit(True)
    for c in required:
        complete = complete & F.col(c).isNotNull()
    tagged = df.withColumn("_complete", complete)
    return tagged.where("_complete").drop("_complete"), tagged.where(~F.col("_complete")).drop("_complete")


def project_to_schema(df: DataFrame, table: Table, stored: bool = True, keep_types: bool = False) -> DataFrame:
    """Fit a sheet to a table's columns: keep known ones, drop the rest, add absent ones as NULL.

    Present columns keep their values (and types unless ``keep_types`` is
    False and a cast is wanted by the caller); absent ones are typed NULLs.
    """
    schema = table.spark_schema(stored=stored)
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f"`{f.name}`"))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)
