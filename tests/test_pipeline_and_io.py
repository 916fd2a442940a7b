"""Full load runs, audit accounting and restarts; sinks; CSV and workbook scans; streaming ingest."""

from __future__ import annotations

import csv
import io
import os
import shutil
import tempfile
import zipfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from balancebook.plans import pipeline as P
from balancebook.plans.reports import audit_summary
from balancebook.sources import sinks
from balancebook.sources.csv import scan_csv
from balancebook.sources.workbooks import scan_workbooks
from .compare import assert_same_rows

TABLE_OF = {"sectors": "sectors", "companies": "companies", "profitandloss": "pl", "balancesheet": "bs",
            "cashflow": "cf", "stock_prices": "prices", "analysis": "analysis", "financial_ratios": "ratios",
            "documents": "documents", "prosandcons": "proscons"}


@pytest.fixture(scope="module")
def full_run(spark, odd):
    target = tempfile.mkdtemp(prefix="bb-full-")
    audit = P.run_full_load(spark, odd, target)
    return target, {r.table_name: r for r in audit.collect()}


def test_audit_csv_has_one_header_and_the_run_rows(spark, full_run):
    target, audit = full_run
    folder = f"{target}/load_audit_csv"
    parts = [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert len(parts) == 1
    with open(os.path.join(folder, parts[0])) as fh:
        lines = fh.read().splitlines()
    assert lines[0].startswith("table_name,source_file,rows_attempted")
    assert sum(1 for line in lines if line.startswith("table_name,")) == 1
    back = {r.table_name: r for r in sinks.read_audit_csv(spark, folder).collect()}
    assert set(back) == set(audit)
    for t, r in audit.items():
        assert (back[t].rows_inserted, back[t].rows_failed, back[t].status) == (r.rows_inserted, r.rows_failed, r.status)
    s = audit_summary(sinks.read_audit_csv(spark, folder)).first()
    assert s.files_processed == 10 and s.rows_inserted == sum(r.rows_inserted for r in audit.values())
    assert s.success_tables + s.partial_tables + s.failed_tables == 10


def test_restart_after_a_stop_loads_nothing_twice(spark, odd, full_run, monkeypatch):
    target = tempfile.mkdtemp(prefix="bb-restart-")
    real = P.load_one
    calls = []

    def stopping(spark_, name, *a, **k):
        if len(calls) == 4:
            raise KeyboardInterrupt("stopped")
        calls.append(name)
        return real(spark_, name, *a, **k)

    monkeypatch.setattr(P, "load_one", stopping)
    with pytest.raises(KeyboardInterrupt):
        P.run_full_load(spark, odd, target)
    monkeypatch.setattr(P, "load_one", real)
    audit = {r.table_name: r for r in P.run_full_load(spark, odd, target).collect()}
    again = {r.table_name: r for r in P.run_full_load(spark, odd, target).collect()}
    reference, ref_audit = full_run
    for table in TABLE_OF:
        a = spark.read.parquet(f"{target}/{table}").drop("created_at", "updated_at").toPandas()
        b = spark.read.parquet(f"{reference}/{table}").drop("created_at", "updated_at").toPandas()
        assert_same_rows(a, b)
        assert (audit[table].rows_inserted, audit[table].rows_failed) == \
            (ref_audit[table].rows_inserted, ref_audit[table].rows_failed)
        assert audit[table].load_timestamp == again[table].load_timestamp


def test_missing_input_is_audited_failed_and_raises(spark, odd):
    src = tempfile.mkdtemp(prefix="bb-partial-src-")
    for name in ("sector_list", "company_master"):
        shutil.copytree(f"{odd}/{name}.parquet", f"{src}/{name}.parquet") if os.path.isdir(f"{odd}/{name}.parquet") \
            else shutil.copy(f"{odd}/{name}.parquet", f"{src}/{name}.parquet")
    target = tempfile.mkdtemp(prefix="bb-partial-")
    with pytest.raises(FileNotFoundError):
        P.run_full_load(spark, src, target)
    audit = {r.table_name: r for r in spark.read.parquet(f"{target}/load_audit").collect()}
    assert audit["profitandloss"].status == "FAILED" and audit["companies"].status in ("SUCCESS", "PARTIAL")


def test_write_table_modes_and_empty_input(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    path = tempfile.mkdtemp(prefix="bb-sink-") + "/t"
    assert sinks.write_table(df, path, "append") == (2, 0)
    assert sinks.write_table(df, path, "append") == (2, 0)
    assert spark.read.parquet(path).count() == 4
    assert sinks.write_table(df, path, "overwrite") == (2, 0)
    assert spark.read.parquet(path).count() == 2
    assert sinks.write_table(df.limit(0), path, "overwrite") == (0, 0)
    assert spark.read.parquet(path).count() == 2
    assert spark.read.parquet(path).schema == df.schema or spark.read.parquet(path).dtypes == df.dtypes


def test_failures_csv_overwrite_append_and_header_only(spark):
    from balancebook.operators.quality import empty_failures

    path = tempfile.mkdtemp(prefix="bb-fail-") + "/report"
    sinks.write_failures_csv(empty_failures(spark), path)
    parts = [f for f in os.listdir(path) if f.endswith(".csv")]
    text = "".join(open(os.path.join(path, p)).read() for p in parts)
    assert text.strip() == ",".join(sinks.FAILURE_COLUMNS)
    assert sinks.read_failures_csv(spark, path).count() == 0
    rows = spark.createDataFrame([("DQ-06", "CRITICAL", "profitandloss", "sales", "company_id=1, year=2023", "> 0",
                                   "-5.00", "sales, \"quoted\"\nnext line")],
                                 ", ".join(f"{c} string" for c in sinks.FAILURE_COLUMNS[:-1]))
    rows = rows.withColumn("checked_at", F.current_timestamp())
    sinks.write_failures_csv(rows, path)
    sinks.write_failures_csv(rows, path, append=True)
    back = sinks.read_failures_csv(spark, path).collect()
    assert len(back) == 2 and back[0].description == "sales, \"quoted\"\nnext line"


def _write_csv(path, header, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\n")
    w.writerow(header)
    w.writerows(rows)
    with open(path, "w") as fh:
        fh.write(buf.getvalue())


def test_scan_csv_round_trip(spark):
    root = tempfile.mkdtemp(prefix="bb-csv-")
    header = ["ticker", "trade_date", "close"]
    a = [["AAA", "2024-01-01", "1,234.50"], ["BBB", "2024-01-02", 'say "hi"'], ["CCC", "", "two\nlines"],
         ["AAA", "2024-01-01", "1,234.50"]]
    b = [["  DDD ", "2024-02-01", "5"]]
    _write_csv(f"{root}/feed/p000/ohlc_0000.csv", header, a)
    _write_csv(f"{root}/feed/p000/ohlc_0000_late.CSV", header, b)
    _write_csv(f"{root}/feed/notes.txt", header, b)
    got = sorted((r.source_file, r.row_num, r.ticker, r.trade_date, r.close) for r in scan_csv(spark, root).collect())
    expect = sorted([("feed/p000/ohlc_0000.csv", i + 2, *[v or None for v in row]) for i, row in enumerate(a)]
                    + [("feed/p000/ohlc_0000_late.CSV", 2, "  DDD ", "2024-02-01", "5")])
    assert got == expect


def _xlsx(rows, shared=False) -> bytes:
    def col(i):
        return chr(65 + i)

    strings, body = [], []
    for ri, vals in enumerate(rows, start=1):
        cells = []
        for ci, v in enumerate(vals):
            if v is None:
                continue
            ref = f"{col(ci)}{ri}"
            if isinstance(v, (int, float)):
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            elif shared:
                strings.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
        body.append(f'<row r="{ri}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets><sheet name="Data" sheetId="1" r:id="rId1"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="worksheet"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(body)}</sheetData></worksheet>')
        if shared:
            sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
            z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")
    return buf.getvalue()


def test_scan_workbooks_by_index_and_name_with_header_row(spark):
    root = tempfile.mkdtemp(prefix="bb-xlsx-")
    os.makedirs(f"{root}/upload")
    with open(f"{root}/upload/a.xlsx", "wb") as fh:
        fh.write(_xlsx([["Ticker", "Market Cap"], ["AAA", 12.5], ["BBB", None], [None, "x"]], shared=True))
    with open(f"{root}/upload/b.XLSX", "wb") as fh:
        fh.write(_xlsx([["title row"], ["Ticker", "Market Cap"], ["CCC", "₹ 5 Cr"]]))
    one = sorted(tuple(r) for r in scan_workbooks(spark, f"{root}/upload/a.xlsx", sheet=0).collect())
    assert one == [("a.xlsx", 2, "AAA", "12.5"), ("a.xlsx", 3, "BBB", None), ("a.xlsx", 4, None, "x")]
    two = [tuple(r) for r in scan_workbooks(spark, f"{root}/upload/b.XLSX", sheet="Data", header_row=1).collect()]
    assert two == [("b.XLSX", 3, "CCC", "₹ 5 Cr")]
    both = scan_workbooks(spark, root, sheet=0).select("source_file").distinct().collect()
    assert sorted(r.source_file for r in both) == ["upload/a.xlsx", "upload/b.XLSX"]
    with pytest.raises(Exception):
        scan_workbooks(spark, f"{root}/upload/a.xlsx", sheet="Missing").collect()


FEED_SCHEMA = ("source_file string, row_num bigint, ticker string, trade_date string, open string, high string, "
               "low string, close string, volume string, adj_close string, received_at timestamp")


def test_a_large_report_is_read_by_several_tasks(spark, tmp_path):
    rows = spark.range(250_000).coalesce(1).selectExpr(*[f"concat('made up\n', id) as {c}" for c in sinks.FAILURE_COLUMNS])
    sinks.write_failures_csv(rows, f"{tmp_path}/report")
    assert len(list((tmp_path / "report").glob("part-*.csv"))) == 3
    back = sinks.read_failures_csv(spark, f"{tmp_path}/report")
    assert back.distinct().count() == 250_000 and back.where("actual not like 'made up\n%'").isEmpty()
