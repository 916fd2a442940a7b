"""Headed CSV extracts as all-string rows with their source file and row number."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_GLOB = "*.[cC][sS][vV]"


def scan_csv(spark: SparkSession, root: str | list[str], columns: list[str] | None = None) -> DataFrame:
    """Read every ``.csv`` file (any letter case) under ``root``, or the files listed, as string columns.

    Adds ``source_file`` (the path below ``root``; for a list the whole path without its scheme) and ``row_num`` (1-based
    sheet row: the header is row 1, so data starts at 2).  Quoted cells may hold commas, quotes and line breaks; nothing
    is trimmed and empty cells are NULL.  All files need the same headers; another one fails the scan.  Multi-line
    parsing makes each file one unsplit input, read in file order, so rows are numbered as they pass.
    """
    reader = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
              .option("quote", '"').option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False).option("enforceSchema", False)
              .option("recursiveFileLookup", True).option("inferSchema", False))
    if isinstance(root, str):
        reader = reader.option("pathGlobFilter", CSV_GLOB)
    raw = reader.csv(root)
    cols = columns or raw.columns
    path = F.col("_metadata.file_path")
    if isinstance(root, str):
        base = root.rstrip("/").split("://", 1)[-1].removeprefix("file:")
        source = F.regexp_extract(path, "^.*?" + re.escape(base) + "/(.*)$", 1)
        source = F.when(source == "", F.regexp_extract(path, "([^/]*)$", 1)).otherwise(source)
    else:
        source = F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    cells = [F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in cols]
    schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in cols)
    return raw.select(source.alias("source_file"), *cells).mapInArrow(_numbered, f"source_file string, row_num bigint, {schema}")


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with their place in their file; a file's rows arrive together and in order."""
    current, row = None, 1
    for batch in batches:
        runs = pc.run_end_encode(batch.column(0))
        numbers, start = np.empty(len(batch), np.int64), 0
        for file, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
            row = row if file == current else 1
            numbers[start:end] = np.arange(row + 1, row + 1 + end - start)
            current, row, start = file, row + end - start, end
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(numbers), *batch.columns[1:]],
                                         ["source_file", "row_num", *batch.schema.names[1:]])
