"""Reading raw sheet tables and stored curated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import TABLES
from ..session import path_exists

RAW_SHEETS = ["sector_list", "company_master", "pl_sheet", "bs_sheet", "cf_sheet", "price_feed",
              "analysis_sheet", "ratio_sheet", "filing_index", "pros_cons"]


def sheet_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_sheet(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw sheet (every cell text, plus ``source_file`` and ``row_num``).

    A missing sheet raises ``FileNotFoundError`` so a load can audit it as FAILED.
    """
    path = sheet_path(source_dir, name)
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    return spread(spark.read.parquet(path))


def spread(df: DataFrame) -> DataFrame:
    """Give a sheet read as fewer splits than the session has cores one split per core.

    Cleaning is CPU-bound per row, so a sheet of some size read as one or two
    splits would leave most cores idle.  Tiny sheets, and large inputs that
    already have more splits than cores, are returned unchanged (no shuffle).
    """
    from ..operators.joins import estimated_bytes

    cores = df.sparkSession.sparkContext.defaultParallelism
    size = estimated_bytes(df) or 0
    if size >= SPREAD_MIN_BYTES and df.rdd.getNumPartitions() * 2 <= cores:
        return df.repartition(cores)
    return df


# Below this size a sheet is cheaper to clean in few tasks than to redistribute.
SPREAD_MIN_BYTES = 8 * 1024 * 1024


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read a stored curated table with its declared schema."""
    path = f"{table_dir.rstrip('/')}/{name}"
    schema = TABLES[name].spark_schema(stored=True) if name in TABLES else None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
