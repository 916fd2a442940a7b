"""Repeated full loads: new input, failures that are retried, and an audit that is always complete."""

import pytest

from balancebook.plans import pipeline as P


@pytest.fixture
def folders(spark, tmp_path, monkeypatch):
    """A source folder with one sheet of made-up sectors, and a target; only sectors are loaded."""
    monkeypatch.setattr(P, "LOAD_ORDER", P.LOAD_ORDER[:1])

    def put(*names):
        rows = [(i, name, "made-up.xlsx", i + 2) for i, name in enumerate(names)]
        spark.createDataFrame(rows, "sector_id long, sector_name string, source_file string, row_num long") \
            .write.mode("overwrite").parquet(f"{tmp_path}/source/sector_list.parquet")

    return put, f"{tmp_path}/source", f"{tmp_path}/target"


def stored(spark, target):
    return {r.sector_name for r in spark.read.parquet(f"{target}/sectors").collect()}


def test_new_input_is_loaded_and_the_same_input_is_not(spark, folders, monkeypatch):
    put, source, target = folders
    put("Mining")
    first = P.run_full_load(spark, source, target).collect()
    monkeypatch.setattr(P, "load_one", lambda *a: pytest.fail("loaded twice"))
    assert P.run_full_load(spark, source, target).collect() == first
    monkeypatch.undo()
    monkeypatch.setattr(P, "LOAD_ORDER", P.LOAD_ORDER[:1])
    put("Mining", "Shipping")
    assert P.run_full_load(spark, source, target).first().rows_inserted == 2
    assert stored(spark, target) == {"Mining", "Shipping"}


def test_write_errors_are_audited_and_retried(spark, folders, monkeypatch):
    put, source, target = folders
    put("Mining")

    def full(*args):
        raise OSError("disk full")

    with monkeypatch.context() as m:
        m.setattr(P, "write_load", full)
        row = P.run_full_load(spark, source, target).first()
    assert (row.status, row.error_message, row.rows_inserted) == ("FAILED", "disk full", 0)
    assert spark.read.parquet(f"{target}/load_audit").first().status == "FAILED"
    assert P.run_full_load(spark, source, target).first().status == "SUCCESS"


def test_stop_before_the_audit_is_published(spark, folders, monkeypatch):
    put, source, target = folders
    put("Mining")

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(P, "_publish_audit", stop)
        with pytest.raises(KeyboardInterrupt):
            P.run_full_load(spark, source, target)
    P.run_full_load(spark, source, target)
    assert spark.read.parquet(f"{target}/load_audit").count() == 1


TABLES = [table for table, _ in P.LOAD_ORDER]


def copy_sheets(spark, source, folder, changed=()):
    """The sheets of a folder; of the changed ones only rows after the first few, so that companies are numbered differently."""
    for _, sheet in P.LOAD_ORDER:
        rows = spark.read.parquet(f"{source}/{sheet}.parquet")
        rows.where("row_num > 6" if sheet in changed else "true").write.mode("overwrite").parquet(f"{folder}/{sheet}.parquet")


def contents(spark, target):
    return {table: sorted(map(str, spark.read.parquet(f"{target}/{table}").drop("created_at", "updated_at").collect())) for table in TABLES}


def test_children_follow_companies_that_failed_once(spark, odd, tmp_path, monkeypatch):
    source, target = f"{tmp_path}/source", f"{tmp_path}/target"
    copy_sheets(spark, odd, source)
    P.run_full_load(spark, source, target)
    before = contents(spark, target)
    copy_sheets(spark, odd, f"{tmp_path}/new", changed=["company_master"])
    spark.read.parquet(f"{tmp_path}/new/company_master.parquet").write.mode("overwrite").parquet(f"{source}/company_master.parquet")

    real = P.write_load

    def full(spark, staged, *args):
        if staged.table.name == "companies":
            raise OSError("disk full")
        return real(spark, staged, *args)

    with monkeypatch.context() as m:
        m.setattr(P, "write_load", full)
        audit = {row.table_name: row for row in P.run_full_load(spark, source, target).collect()}
    assert [audit[table].status for table in TABLES[1:]] == ["FAILED"] * 9 and "companies failed" in audit["cashflow"].error_message
    assert contents(spark, target) == before

    P.run_full_load(spark, source, target)
    fresh = f"{tmp_path}/fresh"
    P.run_full_load(spark, source, fresh)
    after = contents(spark, target)
    assert after == contents(spark, fresh) and after["companies"] != before["companies"]


def test_a_run_starts_with_an_empty_audit(spark, folders, monkeypatch):
    put, source, target = folders
    put("Mining")
    P.run_full_load(spark, source, target)
    put("Mining", "Shipping")

    def stop(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(P, "load_one", stop)
    with pytest.raises(KeyboardInterrupt):
        P.run_full_load(spark, source, target)
    assert spark.read.parquet(f"{target}/load_audit").count() == 0


def test_flat_loads_append(spark, tmp_path):
    companies = spark.createDataFrame([(1, "AAA")], "company_id long, ticker string")
    sheet = spark.createDataFrame([("AAA", "2023", "7.5", "made-up", 2), ("AAA", "2024", "8", "made-up", 3)],
                                  "ticker string, year string, pe_ratio string, source_file string, row_num long")
    for name in ("first", "second"):
        P.load_flat_sheet(spark, sheet, "financial_ratios", companies, str(tmp_path), name)
    stored = spark.read.parquet(f"{tmp_path}/financial_ratios").orderBy("id").collect()
    assert [(row.id, row.year, row.pe_ratio) for row in stored] == [(1, 2023, 7.5), (2, 2024, 8.0), (3, 2023, 7.5), (4, 2024, 8.0)]
    audit = spark.read.parquet(f"{tmp_path}/load_audit").orderBy("id").collect()
    assert [(row.source_file, row.rows_inserted) for row in audit] == [("first", 2), ("second", 2)]
