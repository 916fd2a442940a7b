"""Gate, write and audit: materialise staged loads as curated tables, and the full load run.

Layout under a target folder::

    <target>/<table>                 curated Parquet table (ids, created_at, updated_at)
    <target>/_quarantine/<table>     rejected rows with their violations
    <target>/_staging/<table>        staged rows of the last load (one materialisation)
    <target>/_done/<table>.json      audit row and version of a finished table (restart marker)
    <target>/load_audit              the run's audit table
    <target>/load_audit_csv          the run's audit as one headed CSV

Every write overwrites a deterministic path.  A table's version stands for its
input files and its parent's version: sectors are the companies' parent, and
companies that of all others.  A table whose marker names the present version is
not loaded again, so a run stopped at any point and started again leaves the same
tables and audit rows: nothing is loaded twice.  New or changed files are loaded,
failed tables are loaded again, and whatever reloads the companies, and so may
number them anew, reloads their children.  A table isn't loaded while its parent's
load has failed.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.contracts import stored_max_id
from ..operators.joins import broadcast_if_small
from ..operators.ordering import number_in_order, number_within_groups
from ..schema import COMPANIES, SECTORS, SOURCE_ORDER, TABLES
from ..session import checkpoint_df, path_exists, read_text, release, write_text
from ..sources.files import scan_files
from ..sources.sinks import AUDIT_CSV_COLUMNS, write_audit_csv
from ..sources.tables import read_sheet, read_table, sheet_path
from . import loads as L

AUDIT_COLUMNS = ["table_name", "source_file", "rows_attempted", "rows_inserted", "rows_updated",
                 "rows_failed", "load_timestamp", "status", "error_message"]
AUDIT_SCHEMA = (
    "table_name string, source_file string, rows_attempted bigint, rows_inserted bigint, "
    "rows_updated bigint, rows_failed bigint, load_timestamp timestamp, status string, error_message string"
)

# Load order: dimensions first so children see the companies just loaded.
LOAD_ORDER = [
    ("sectors", "sector_list"), ("companies", "company_master"), ("profitandloss", "pl_sheet"),
    ("balancesheet", "bs_sheet"), ("cashflow", "cf_sheet"), ("stock_prices", "price_feed"),
    ("analysis", "analysis_sheet"), ("financial_ratios", "ratio_sheet"),
    ("documents", "filing_index"), ("prosandcons", "pros_cons"),
]


def audit_row(table_name: str, source_file: str, attempted: int, inserted: int, failed: int,
              updated: int = 0, error: str | None = None) -> dict:
    """One load-audit record: SUCCESS when nothing failed, PARTIAL when some rows did, FAILED on error."""
    status = "FAILED" if error is not None else ("SUCCESS" if failed == 0 else "PARTIAL")
    return {
        "table_name": table_name, "source_file": source_file,
        "rows_attempted": int(attempted), "rows_inserted": 0 if error is not None else int(inserted),
        "rows_updated": int(updated), "rows_failed": int(failed),
        "load_timestamp": dt.datetime.now(dt.timezone.utc),
        "status": status, "error_message": error,
    }


def audit_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[c] for c in AUDIT_COLUMNS) for r in rows], AUDIT_SCHEMA)


def _with_company_ids(accepted: DataFrame, known_ids: DataFrame | None) -> DataFrame:
    """Number companies in source order; those in ``known_ids`` keep their id, and new ids follow the largest of these."""
    if known_ids is None:
        return number_in_order(accepted, SOURCE_ORDER, out="company_id")
    last = known_ids.agg(F.coalesce(F.max("company_id"), F.lit(0))).first()[0]
    matched = checkpoint_df(accepted.join(broadcast_if_small(known_ids), "ticker", "left"))
    new = number_in_order(matched.where("company_id is null").drop("company_id"), SOURCE_ORDER, out="company_id", start=last)
    return matched.where("company_id is not null").unionByName(new)


def write_load(spark: SparkSession, staged: L.Staged, target_dir: str, source_file: str, append: bool = False,
               known_ids: DataFrame | None = None) -> dict:
    """Materialise one staged load: staging, curated table, quarantine; return its audit row.

    Every input row counts as attempted, and every dropped or quarantined one as failed.  ``append`` keeps the stored
    rows, and new ids follow theirs.  ``known_ids`` (``ticker``, ``company_id``) are ids that companies keep.
    """
    table = staged.table
    target = target_dir.rstrip("/")
    staging = f"{target}/_staging/{table.name}"
    rows = staged.rows.withColumn("drop_reason", F.lit(None).cast("string"))
    counted = "candidates" in rows.columns  # then dropped rows are what is missing, and needn't be written
    if not counted:
        dropped = staged.dropped.withColumn(L.VIOLATIONS, F.array().cast("array<string>"))
        rows = rows.unionByName(dropped, allowMissingColumns=True)
    rows.write.mode("overwrite").parquet(staging)

    stored = spark.read.parquet(staging)
    accepted = stored.where(F.col("drop_reason").isNull() & (F.size(L.VIOLATIONS) == 0))
    now = F.current_timestamp()
    append = append and path_exists(spark, f"{target}/{table.name}")
    if table.name == "companies":
        out = _with_company_ids(accepted.drop("company_id"), known_ids).select(*table.names)
    elif table.name == "sectors":
        out = accepted.select(*table.names)
    else:
        last = stored_max_id(read_table(spark, target, table.name)) if append else 0
        if table.name == "stock_prices":  # one row per company and day, so a company's rows fit a task
            out = number_within_groups(accepted, "company_id", "price_date", start=last)
        else:
            out = number_in_order(accepted, staged.id_order, out="id", start=last)
        out = out.select("id", *table.names)
    mode = "append" if append else "overwrite"
    out = out.withColumn("created_at", now).withColumn("updated_at", now)
    out.write.mode(mode).parquet(f"{target}/{table.name}")
    quarantine = stored.where(F.col("drop_reason").isNull() & (F.size(L.VIOLATIONS) > 0))
    quarantine.drop("drop_reason").write.mode(mode).parquet(f"{target}/_quarantine/{table.name}")

    c = stored.agg(
        F.count_if(F.col("drop_reason").isNull()).alias("staged"),
        F.count_if(F.col("drop_reason").isNull() & (F.size(L.VIOLATIONS) == 0)).alias("inserted"),
        F.count_if(F.col("drop_reason").isNull() & (F.size(L.VIOLATIONS) > 0)).alias("quarantined"),
        F.count_if(F.col("drop_reason").isNotNull()).alias("dropped"),
        F.sum("candidates" if counted else F.lit(0)).alias("candidates"),
    ).first()
    grain_is_source = table.name not in ("profitandloss", "balancesheet", "cashflow", "sectors")
    attempted = staged.attempted.count() if grain_is_source else c["staged"] + c["dropped"]
    dropped_rows = attempted - (c["candidates"] or 0) if counted else c["dropped"]
    return audit_row(table.name, source_file, attempted, c["inserted"], dropped_rows + c["quarantined"])


@dataclass(frozen=True)
class Source:
    """Where a table's raw sheet comes from: a name for the audit, the paths that hold it, and how to read them."""

    name: str
    paths: list[str]
    read: Callable[[], DataFrame]


def stored_sheet(spark: SparkSession, table_name: str, source_dir: str) -> Source:
    """The raw sheet of a table in a folder of sheets stored as Parquet."""
    sheet = dict(LOAD_ORDER)[table_name]
    path = sheet_path(source_dir, sheet)
    return Source(path, [path], lambda: read_sheet(spark, source_dir, sheet))


def stored_company_dim(spark: SparkSession, target_dir: str) -> DataFrame:
    return read_table(spark, target_dir, "companies").select("company_id", "ticker")


def stage_for(spark: SparkSession, table_name: str, sheet: DataFrame, target_dir: str) -> L.Staged:
    """Build the staged load of one table from its raw sheet and the stored parents."""
    if table_name == "sectors":
        return L.stage_sectors(sheet)
    if table_name == "companies":
        return L.stage_companies(sheet, read_table(spark, target_dir, "sectors").select("sector_id", "sector_name"))
    dim = stored_company_dim(spark, target_dir)
    builders = {
        "profitandloss": L.stage_profitloss, "balancesheet": L.stage_balancesheet,
        "cashflow": L.stage_cashflow, "stock_prices": L.stage_prices,
        "analysis": L.stage_analysis, "financial_ratios": L.stage_financial_ratios,
        "documents": L.stage_documents, "prosandcons": L.stage_prosandcons,
    }
    return builders[table_name](sheet, dim)


class UnreadableInput(Exception):
    """An input that is missing or can't be read, with the audit row of the load that needed it."""

    def __init__(self, row: dict):
        super().__init__(row["error_message"])
        self.audit_row = row


def load_one(spark: SparkSession, table_name: str, source: Source, target_dir: str) -> dict:
    """Load one table; any error is audited FAILED, and an input that is missing or unreadable is raised too."""
    failed = lambda error: audit_row(table_name, source.name, 0, 0, 0, error=error)
    try:
        sheet = source.read()
    except FileNotFoundError as exc:
        exc.audit_row = failed(f"missing input: {exc}")
        raise
    except Exception as exc:
        raise UnreadableInput(failed(f"unreadable input: {exc}")) from exc
    try:
        return write_load(spark, stage_for(spark, table_name, sheet, target_dir), target_dir, source.name)
    except Exception as exc:
        return failed(str(exc))


def load_statement_sheet(spark: SparkSession, sheet: DataFrame, table_name: str, company_dim: DataFrame, target_dir: str,
                         source_file: str, measure: str | None = None) -> dict:
    """Load one yearly statement sheet, which may lack line items and then holds only ``measure``; return its audit row.

    Without ``measure``, such a sheet holds sales if the table is ``profitandloss`` and is audited FAILED otherwise.
    So is a sheet without a ticker or year column.
    """
    stage = {"profitandloss": L.stage_profitloss, "balancesheet": L.stage_balancesheet, "cashflow": L.stage_cashflow}[table_name]
    named = {"measure": measure} if measure else {}
    return _load_audited(spark, lambda: stage(sheet, company_dim, **named), table_name, target_dir, source_file)


def load_flat_sheet(spark: SparkSession, sheet: DataFrame, table_name: str, company_dim: DataFrame, target_dir: str,
                    source_file: str, header_map: dict[str, str] | None = None) -> dict:
    """Add every row of a known company from a flat sheet to the stored table, with no rule enforced; return its audit row.

    The audit keeps the rows of earlier loads into the same target.  A header that names no column of the table is audited FAILED, and nothing is stored.
    """
    return _load_audited(spark, lambda: L.stage_flat(sheet, company_dim, TABLES[table_name], header_map, enforce=False),
                         table_name, target_dir, source_file, append=True)


def _load_audited(spark: SparkSession, stage: Callable[[], L.Staged], table_name: str, target_dir: str, source_file: str,
                  append: bool = False) -> dict:
    earlier = []
    if append and path_exists(spark, f"{target_dir}/load_audit"):  # one row per load
        earlier = [row.asDict() for row in spark.read.parquet(f"{target_dir}/load_audit").select(*AUDIT_COLUMNS).collect()]
    try:
        row = write_load(spark, stage(), target_dir, source_file, append)
    except Exception as exc:
        row = audit_row(table_name, source_file, 0, 0, 0, error=str(exc))
    _publish_audit(spark, target_dir, [*earlier, row])
    return row


def input_version(spark: SparkSession, paths: list[str], parent: str | None) -> str:
    """One hash of the names, sizes and change times of all files under the paths, and of the parent table's version."""
    found = []
    for name in paths:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files = fs.listFiles(path, True) if fs.exists(path) else None
        while files is not None and files.hasNext():
            file = files.next()
            found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha256("\n".join([*found, str(parent)]).encode()).hexdigest()


def _marker_path(target_dir: str, table_name: str) -> str:
    return f"{target_dir.rstrip('/')}/_done/{table_name}.json"


def finished_load(spark: SparkSession, target_dir: str, table_name: str) -> tuple[str | None, dict | None]:
    """Version and audit row of a table's last load, if it ended well."""
    marker = json.loads(read_text(spark, _marker_path(target_dir, table_name)) or "{}")
    row = marker.get("audit")
    return marker.get("version"), row and row | {"load_timestamp": dt.datetime.fromisoformat(row["load_timestamp"])}


def mark_load(spark: SparkSession, target_dir: str, table_name: str, version: str | None = None, row: dict | None = None) -> None:
    row = row and row | {"load_timestamp": row["load_timestamp"].isoformat()}
    write_text(spark, _marker_path(target_dir, table_name), json.dumps({"version": version, "audit": row}))


def _publish_audit(spark: SparkSession, target_dir: str, rows: list[dict]) -> None:
    audit = audit_frame(spark, rows)
    target = target_dir.rstrip("/")
    # One row per table of the run: a bounded handful, so a plain window is fine.
    ids = audit.withColumn("id", F.row_number().over(Window.orderBy("load_timestamp", "table_name")).cast("long"))
    ids.select("id", *AUDIT_COLUMNS).write.mode("overwrite").parquet(f"{target}/load_audit")
    write_audit_csv(audit.select(*AUDIT_CSV_COLUMNS), f"{target}/load_audit_csv")


def run_full_load(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Load every raw sheet into the curated tables in dependency order.

    Returns one audit row per table.  Tables already loaded from the same input
    files and the same companies are not loaded again; their saved audit rows are
    reused.  A missing input is audited FAILED, the audit is published, and the
    error is raised.
    """
    return _load_all(spark, {table: stored_sheet(spark, table, source_dir) for table, _ in LOAD_ORDER}, target_dir)


def load_files(spark: SparkSession, file_map: dict[str, list[str]], target_dir: str) -> DataFrame:
    """Load the tables that ``file_map`` names from their CSV extracts and ``.xlsx`` workbooks, given in source order.

    Works like ``run_full_load``; a file's format changes nothing.  Tables that the map leaves out stay as they are
    stored.  A missing or unreadable file is audited FAILED and raised.
    """
    if unknown := set(file_map) - set(TABLES):
        raise ValueError(f"the file map names unknown tables: {sorted(unknown)}")
    decoded: list[DataFrame] = []

    def read(files: list[str]) -> DataFrame:
        # Decoded once, which also finds unreadable files before anything of the table is written.
        decoded.append(checkpoint_df(scan_files(spark, files)))
        return decoded[-1]

    audit = _load_all(spark, {table: Source(", ".join(files), files, lambda files=files: read(files)) for table, files in file_map.items()},
                      target_dir)
    release(*decoded)
    return audit


def _load_all(spark: SparkSession, sources: dict[str, Source], target_dir: str) -> DataFrame:
    rows: list[dict] = []
    versions: dict[str, str | None] = {}
    _publish_audit(spark, target_dir, rows)  # nothing of an earlier run stays
    for table_name, _sheet in LOAD_ORDER:
        parent = {"sectors": None, "companies": "sectors"}.get(table_name, "companies")
        version, saved = finished_load(spark, target_dir, table_name)
        if table_name not in sources:
            versions[table_name] = version
            continue
        source = sources[table_name]
        if parent in sources and versions[parent] is None:
            row = audit_row(table_name, source.name, 0, 0, 0, error=f"not loaded, because {parent} failed")
            versions[table_name] = None
        else:
            present = input_version(spark, source.paths, versions.get(parent))
            if version == present:
                row = saved
            else:
                mark_load(spark, target_dir, table_name)  # until it is loaded, the table belongs to no version
                try:
                    row = load_one(spark, table_name, source, target_dir)
                except (FileNotFoundError, UnreadableInput) as exc:
                    _publish_audit(spark, target_dir, [*rows, exc.audit_row])
                    raise
                if row["status"] != "FAILED":
                    mark_load(spark, target_dir, table_name, present, row)
            versions[table_name] = None if row["status"] == "FAILED" else present
        rows.append(row)
        _publish_audit(spark, target_dir, rows)
    return audit_frame(spark, rows)


def curated_tables(spark: SparkSession, target_dir: str) -> dict[str, DataFrame]:
    """The stored curated tables of a finished run, keyed by name."""
    return {name: read_table(spark, target_dir, name) for name in TABLES}


__all__ = ["run_full_load", "write_load", "load_one", "audit_row", "curated_tables", "LOAD_ORDER",
           "COMPANIES", "SECTORS"]
