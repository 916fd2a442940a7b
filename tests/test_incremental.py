"""Tables updated delivery by delivery equal those of one full load."""

import pytest
from pyspark.sql import functions as F

from balancebook.plans import incremental as I
from balancebook.plans import pipeline as P

TABLES = [table for table, _ in P.LOAD_ORDER]


def deliver(spark, source, folder, late):
    """Every other source file of each sheet, in order; sectors come with the first delivery."""
    for table, sheet in P.LOAD_ORDER:
        rows = spark.read.parquet(f"{source}/{sheet}.parquet")
        if table == "sectors":
            if not late:
                rows.write.parquet(f"{folder}/{sheet}.parquet")
            continue
        files = [r.source_file for r in rows.select("source_file").distinct().orderBy("source_file").collect()]
        rows.where(F.col("source_file").isin(files[late::2])).write.parquet(f"{folder}/{sheet}.parquet")


def contents(spark, target, kind=""):
    """All rows by ticker instead of company id, without ids and timestamps."""
    tickers = {r.company_id: r.ticker for r in spark.read.parquet(f"{target}/companies").collect()}
    found = {}
    for table in TABLES:
        rows = spark.read.parquet(f"{target}/{kind}{table}").drop("id", "created_at", "updated_at", "candidates")
        columns = sorted(rows.columns)
        found[table] = sorted(str([tickers.get(r[c]) if c == "company_id" else r[c] for c in columns]) for r in rows.collect())
    return found


@pytest.fixture(scope="module")
def deliveries(spark, odd, tmp_path_factory):
    folder = tmp_path_factory.mktemp("deliveries")
    for late in (0, 1):
        deliver(spark, odd, f"{folder}/{late}", late)
    P.run_full_load(spark, odd, f"{folder}/full")
    return folder


def test_two_deliveries_equal_a_full_load(spark, deliveries, tmp_path, monkeypatch):
    """The second one is stopped twice and goes on; after that, known files that arrive again change nothing."""
    target = f"{tmp_path}/target"
    I.update_tables(spark, f"{deliveries}/0", target)
    ids = lambda: {r.ticker: r.company_id for r in spark.read.parquet(f"{target}/companies").collect()}
    before = ids()
    real = I.write_load

    for stopped in ("companies", "stock_prices"):
        def stop(spark, staged, *args, stopped=stopped, **kwargs):
            row = real(spark, staged, *args, **kwargs)
            if staged.table.name == stopped:
                raise KeyboardInterrupt
            return row

        with monkeypatch.context() as m:
            m.setattr(I, "write_load", stop)
            with pytest.raises(KeyboardInterrupt):
                I.update_tables(spark, f"{deliveries}/1", target)
    I.update_tables(spark, f"{deliveries}/1", target)
    after = ids()
    assert contents(spark, target) == contents(spark, f"{deliveries}/full")
    assert contents(spark, target, "_quarantine/") == contents(spark, f"{deliveries}/full", "_quarantine/")
    assert all(after[t] == i for t, i in before.items() if t in after) and len(set(after.values())) == len(after)
    assert spark.read.parquet(f"{target}/load_audit").groupBy("table_name").count().where("count <> 2").isEmpty()

    again = f"{tmp_path}/again"
    for _, sheet in P.LOAD_ORDER[1:]:
        spark.read.parquet(f"{deliveries}/0/{sheet}.parquet").write.parquet(f"{again}/{sheet}.parquet")
    monkeypatch.setattr(I, "write_load", lambda *a, **k: pytest.fail("loaded twice"))
    I.update_tables(spark, again, target)


def test_tables_of_a_full_load_are_refused(spark, deliveries):
    with pytest.raises(ValueError, match="full load"):
        I.update_tables(spark, f"{deliveries}/0", f"{deliveries}/full")
