"""Run reports: the load-audit summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def audit_summary(audit: DataFrame) -> DataFrame:
    """One row: audit rows, rows inserted and failed, and tables per status."""
    return audit.agg(
        F.count(F.lit(1)).cast("long").alias("files_processed"),
        F.coalesce(F.sum("rows_inserted"), F.lit(0)).cast("long").alias("rows_inserted"),
        F.coalesce(F.sum("rows_failed"), F.lit(0)).cast("long").alias("rows_failed"),
        F.count_if(F.col("status") == "SUCCESS").cast("long").alias("success_tables"),
        F.count_if(F.col("status") == "PARTIAL").cast("long").alias("partial_tables"),
        F.count_if(F.col("status") == "FAILED").cast("long").alias("failed_tables"),
    )
