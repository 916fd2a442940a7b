"""Sinks: curated Parquet tables and headed CSV reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FAILURE_COLUMNS = ["rule_id", "severity", "table_name", "column_name", "row_identifier",
                   "expected", "actual", "description", "checked_at"]
ROWS_PER_FILE = 100_000
AUDIT_CSV_COLUMNS = ["table_name", "source_file", "rows_attempted", "rows_inserted", "rows_updated",
                     "rows_failed", "load_timestamp", "status", "error_message"]


def write_table(df: DataFrame, path: str, mode: str = "append") -> tuple[int, int]:
    """Append to (``mode="append"``) or replace (``"overwrite"``) a Parquet table.

    Returns ``(inserted, failed)``.  The row count is observed during the write
    itself, so the data is produced once.  An empty input writes nothing and
    returns ``(0, 0)``; a write error raises.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"unknown mode {mode!r}")
    if df.isEmpty():
        return 0, 0
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode(mode).parquet(path)
    return int(obs.get["n"]), 0


def write_headed_csv(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False) -> None:
    """Write a CSV folder with a header line in every part file.

    Cells may hold line breaks, so a part file is read by one task; it therefore holds at most ``ROWS_PER_FILE`` rows.
    An empty frame still writes a header-only file.  ``single_file`` gathers
    the rows into one part file; use it only for reports of bounded size.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode(mode).option("header", True).option("escape", '"').option("quoteAll", False)
     .option("maxRecordsPerFile", 0 if single_file else ROWS_PER_FILE)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path))


def read_headed_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_failures_csv(failures: DataFrame, path: str, append: bool = False) -> None:
    """Write data-quality failures as a headed nine-column CSV (header-only when empty)."""
    out = failures.select(*[F.col(c).cast("string").alias(c) for c in FAILURE_COLUMNS])
    write_headed_csv(out, path, mode="append" if append else "overwrite")


FAILURE_CSV_SCHEMA = ", ".join(f"{c} string" for c in FAILURE_COLUMNS)


def read_failures_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_headed_csv(spark, path, FAILURE_CSV_SCHEMA)


def write_audit_csv(audit: DataFrame, path: str) -> None:
    """Rewrite the load-audit CSV with exactly the given rows and one header line.

    The audit has one row per table of a run, a bounded handful, so it is
    written as a single file; rewriting the whole run's rows after each table
    gives "truncate at start, append after each table" with one header.
    """
    out = audit.select(*[F.col(c) for c in AUDIT_CSV_COLUMNS])
    write_headed_csv(out, path, mode="overwrite", single_file=True)


AUDIT_CSV_SCHEMA = (
    "table_name string, source_file string, rows_attempted bigint, rows_inserted bigint, "
    "rows_updated bigint, rows_failed bigint, load_timestamp timestamp, status string, error_message string"
)


def read_audit_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_headed_csv(spark, path, AUDIT_CSV_SCHEMA)


def register_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql_over_tables(spark: SparkSession, tables: dict[str, DataFrame], sql: str) -> DataFrame:
    """Run caller-supplied SQL over the given tables, registered as views under their names."""
    register_tables(spark, tables)
    return spark.sql(sql)
