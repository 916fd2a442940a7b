"""Bring stored tables up to date as files arrive, without loading earlier files again.

Source order decides which row wins, not arrival, so a late file can replace a stored
row, make a company known whose rows came earlier, or displace one.  What can still
win is therefore kept, cleaned and reduced, beside the tables::

    <target>/_arrived/<table>/<delivery>/rows    the delivery's rows that can matter, now or later
    <target>/_arrived/<table>/<delivery>/files   the source files they came from
    <target>/_company_ids/delivery=<delivery>    ids given to new companies
    <target>/load_audit/delivery=<delivery>      one audit row per table

A delivery adds to these folders and rewrites nothing in them.  Prices are kept typed, one
row per ticker and day of a delivery; statements as the first row per ticker and measure.

A table is built anew from the kept rows if rows arrived for it or if its parent's keys
changed; other tables stay as they are.  Companies keep their ids, also when they leave
and come back.  Every step writes a path of its own and is marked when it is complete, so
a stopped update can be started again, and a file that arrives again is passed over.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..schema import BS_LABELS, CF_LABELS, PL_LABELS, TABLES
from ..session import path_exists, read_text, write_text
from ..sources.tables import read_sheet, read_table, sheet_path
from . import loads as L
from .pipeline import (
    LOAD_ORDER, audit_frame, audit_row, finished_load, input_version, mark_load, stage_for, stored_company_dim, write_load,
)

_LABELS = {"profitandloss": PL_LABELS, "balancesheet": BS_LABELS, "cashflow": CF_LABELS}
_FLAT = ("analysis", "financial_ratios", "documents", "prosandcons")


def update_tables(spark: SparkSession, delivery_dir: str, target_dir: str) -> DataFrame:
    """Add a folder of raw sheets to the stored tables; return one audit row per table.

    The tables then equal those of a full load of all rows delivered so far, but for ids and timestamps.  Sheets may be
    missing from a delivery.  Rows of a source file that an earlier delivery held are passed over; so are sectors
    whose id is known.  The audit counts the kept rows that were considered for a table and those stored after
    the delivery.  An error is audited FAILED and raised.

    The target must be new, or written by this function alone.
    """
    target = target_dir.rstrip("/")
    if path_exists(spark, f"{target}/companies") and not path_exists(spark, f"{target}/_arrived"):
        raise ValueError(f"{target} holds tables of a full load, whose files this update doesn't know")
    delivery = "d" + input_version(spark, [sheet_path(delivery_dir, sheet) for _, sheet in LOAD_ORDER], None)[:24]
    audit: list[dict] = []
    keys = ""  # of the parent table, as they are after this delivery
    for table, sheet in LOAD_ORDER:
        try:
            _keep_arrivals(spark, table, sheet, delivery_dir, target, delivery)
            row = _refresh(spark, table, target, delivery, keys)
        except Exception as exc:
            _write_audit(spark, target, delivery, [*audit, audit_row(table, delivery_dir, 0, 0, 0, error=str(exc))])
            raise
        audit.append(row)
        if table in ("sectors", "companies"):
            keys = _key_version(spark, target, table)
    _write_audit(spark, target, delivery, audit)
    return audit_frame(spark, audit)


def _parts(spark: SparkSession, target: str, table: str) -> list[str]:
    """The folders of all deliveries whose rows of a table are kept completely."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{target}/_arrived/{table}/*/complete")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(str(status.getPath().getParent()) for status in found or [])


def _arrived(spark: SparkSession, parts: list[str], what: str) -> DataFrame:
    """What was kept of all deliveries; a later sheet may have further columns."""
    return spark.read.option("mergeSchema", True).parquet(*[f"{part}/{what}" for part in parts])


def _keep_arrivals(spark: SparkSession, table: str, sheet: str, delivery_dir: str, target: str, delivery: str) -> None:
    part = f"{target}/_arrived/{table}/{delivery}"
    parts = _parts(spark, target, table)
    if path_exists(spark, f"{part}/complete") or parts and not path_exists(spark, sheet_path(delivery_dir, sheet)):
        return
    rows = read_sheet(spark, delivery_dir, sheet)
    origin = "sector_id" if table == "sectors" else "source_file"
    if parts:
        rows = rows.join(broadcast_if_small(_arrived(spark, parts, "files")), origin, "left_anti")
    rows.select(origin).distinct().write.mode("overwrite").parquet(f"{part}/files")
    if table in _LABELS:
        kept = L.first_labelled_rows(rows, _LABELS[table])
    elif table == "stock_prices":
        kept = L.first_prices_by_ticker(rows)
    elif table in _FLAT:
        kept = L.typed_flat_rows(rows, TABLES[table])
    else:  # dimensions are small, and every row of theirs may matter
        kept = rows
    kept.write.mode("overwrite").parquet(f"{part}/rows")
    brought = not spark.read.parquet(f"{part}/files").isEmpty()
    write_text(spark, f"{part}/complete", "rows" if brought else "nothing new")


def _refresh(spark: SparkSession, table: str, target: str, delivery: str, parent_keys: str) -> dict:
    """Build a table from all kept rows, unless these and the parent's keys are those it was built from; its audit row."""
    parts = [p for p in _parts(spark, target, table) if read_text(spark, f"{p}/complete") == "rows"]
    present = hashlib.sha256("\n".join([*(p.rsplit("/", 1)[1] for p in parts), parent_keys]).encode()).hexdigest()
    version, saved = finished_load(spark, target, table)
    if version == present:
        return saved
    rows = _arrived(spark, parts or _parts(spark, target, table), "rows")
    mark_load(spark, target, table)  # until it is written, the table belongs to no version
    known_ids = None
    if table == "stock_prices":
        typed = L.resolve_company_id(rows, stored_company_dim(spark, target))
        staged = L.stage_typed_prices(typed, rows)
    elif table in _FLAT:
        staged = L.stage_typed_flat(rows, stored_company_dim(spark, target), TABLES[table])
    else:
        staged = stage_for(spark, table, rows, target)
        known_ids = _company_ids(spark, target, delivery) if table == "companies" else None
    row = write_load(spark, staged, target, delivery, known_ids=known_ids)
    if known_ids is not None:
        new = stored_company_dim(spark, target).join(broadcast_if_small(known_ids), "ticker", "left_anti")
        new.select("ticker", "company_id").write.mode("overwrite").parquet(f"{target}/_company_ids/delivery={delivery}")
    mark_load(spark, target, table, present, row)
    return row


def _company_ids(spark: SparkSession, target: str, delivery: str) -> DataFrame:
    """The ids that earlier deliveries gave to companies, whether these are stored now or not."""
    schema = "ticker string, company_id long, delivery string"
    path = f"{target}/_company_ids"
    ids = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    return ids.where(F.col("delivery") != delivery).select("ticker", "company_id")


def _key_version(spark: SparkSession, target: str, table: str) -> str:
    """A short value that changes with the keys and names by which other tables refer to this one."""
    key = ["sector_id", "sector_name"] if table == "sectors" else ["company_id", "ticker"]
    return str(tuple(read_table(spark, target, table).agg(F.count("*"), F.bit_xor(F.xxhash64(*key))).first()))


def _write_audit(spark: SparkSession, target: str, delivery: str, rows: list[dict]) -> None:
    audit_frame(spark, rows).write.mode("overwrite").parquet(f"{target}/load_audit/delivery={delivery}")
