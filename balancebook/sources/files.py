"""A raw sheet that arrives as several files, CSV extracts and workbooks mixed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..session import path_exists
from .csv import scan_csv
from .workbooks import plain_path, scan_workbooks


def scan_files(spark: SparkSession, files: list[str], sheet: str | int = 0, header_row: int = 0) -> DataFrame:
    """All rows of the files as text cells, whatever format each file has; ``sheet`` and ``header_row`` are for workbooks.

    ``source_file`` starts with the file's place in the list, so that source order is the order given.  Columns that a
    file lacks are NULL.  A missing file raises ``FileNotFoundError``, one of another format ``ValueError``.
    """
    for file in files:
        if not path_exists(spark, file):
            raise FileNotFoundError(file)
    of_format = lambda suffix: [f for f in files if f.lower().endswith(suffix)]
    extracts, workbooks = of_format(".csv"), of_format(".xlsx")
    if len(extracts) + len(workbooks) < len(files) or not files:
        raise ValueError(f"neither CSV extracts nor workbooks: {sorted(set(files) - {*extracts, *workbooks})}")
    parts = [scan_csv(spark, extracts)] if extracts else []
    parts += [scan_workbooks(spark, workbooks, sheet, header_row)] if workbooks else []
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1], allowMissingColumns=True)
    places = spark.createDataFrame([(plain_path(file), f"{i:07d} {file}") for i, file in enumerate(files)], "source_file string, _placed string")
    named = rows.join(broadcast_if_small(places), "source_file")
    return named.select(F.col("_placed").alias("source_file"), *[F.col(f"`{c}`") for c in rows.columns if c != "source_file"])
