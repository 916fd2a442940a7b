"""Company and sector trends, restated figures and stored-table validation on small tables made up for these tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from balancebook.operators.sums import exact_sums
from balancebook.plans import analytics as A
from balancebook.plans import loads as L
from balancebook.plans import pipeline as P
from balancebook.plans import trends as T
from balancebook.plans.stored_validation import checks, validate_stored

DAY = dt.date


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


@pytest.fixture(scope="module")
def prices(spark):
    return spark.createDataFrame([
        (1, DAY(2020, 3, 30), 100.0), (1, DAY(2020, 3, 31), 110.0), (1, DAY(2021, 3, 31), 55.0),
        (2, DAY(2020, 3, 31), 10.0), (2, DAY(2020, 4, 1), 20.0)], "company_id long, price_date date, close_price double")


def test_exact_sums_accept_any_size_and_order(spark):
    data = [("a", 1e30), ("a", -1e30), ("a", 2e30), (None, 0.1), (None, 0.2), (None, None), ("c", None), ("d", 1e300)]
    df = spark.createDataFrame(data, "k string, x double")
    for parts in (1, 7):
        found = {r.k: r for r in exact_sums(df.repartition(parts), ["k"], ["x"]).collect()}
        assert math.isclose(found["a"].x_sum, 2e30) and math.isclose(found["d"].x_mean, 1e300)
        assert (found[None].x_sum, found[None].x_n, found[None].x_mean) == (0.3, 2, 0.15)
        assert (found["c"].x_sum, found["c"].x_mean, found["c"].x_n) == (None, None, 0)


def test_sector_profit_takes_very_large_profits(spark):
    pl = spark.createDataFrame([(1, 2020, 1e30, 5.0), (2, 2020, 1.0, None)], "company_id long, year int, net_profit double, opm_percent double")
    companies = spark.createDataFrame([(1, "A", "AA", 1), (2, "B", "BB", 1)], "company_id long, company_name string, ticker string, sector_id long")
    sectors = spark.createDataFrame([(1, "Cement")], "sector_id long, sector_name string")
    row = A.sector_profit(pl, companies, sectors).first()
    assert row.company_count == 2 and math.isclose(row.total_net_profit_cr, 1e30) and row.avg_opm_pct == 5.0


def test_daily_pe_uses_only_ended_years(spark, prices):
    pl = spark.createDataFrame([(1, 2019, 5.0), (1, 2020, -2.0), (1, 2021, None)], "company_id long, year int, eps double")
    assert [r[3:] for r in rows(T.daily_pe(prices, pl), "company_id", "price_date")] == [
        (2019, 5.0, 20.0), (2020, -2.0, None), (2020, -2.0, None), (None, None, None), (None, None, None)]


def test_growth_runs_break_at_gaps_and_prefer_the_latest(spark):
    profits = {1: {2015: 1.0, 2016: 2.0, 2017: 3.0, 2018: 3.0, 2019: 4.0, 2020: 5.0}, 2: {2015: 1.0, 2017: 2.0},
               3: {2015: -5.0, 2016: -1.0, 2017: None, 2018: 4.0}}
    pl = spark.createDataFrame([(c, y, p) for c, own in profits.items() for y, p in own.items()], "company_id long, year int, net_profit double")
    assert rows(T.profit_growth_runs(pl), "company_id") == [(1, 2, 2019, 2020, 3.0, 5.0), (3, 1, 2016, 2016, -5.0, -1.0)]


def test_rating_outcomes(spark, prices):
    analysis = spark.createDataFrame([(1, 2020, "Buy"), (2, 2020, "BUY"), (3, 2020, None)], "company_id long, year int, analyst_rating string")
    found = {r[1]: r[2:] for r in rows(T.rating_outcomes(analysis, prices), "year")}
    assert found[None] == (1, 0, None)
    assert found["BUY"][:2] == (2, 2) and math.isclose(found["BUY"][2], (-50 + 100) / 2)


def test_sector_index_starts_at_100_and_ignores_price_levels(spark, prices):
    companies = spark.createDataFrame([(1, 7), (2, 7)], "company_id long, sector_id long")
    found = rows(T.sector_price_index(prices, companies), "price_date")
    assert [r[2] for r in found] == [0, 1, 1, 1]
    assert all(math.isclose(r[4], x) for r, x in zip(found, [100, 110, 220, 110], strict=True))
    scaled = prices.selectExpr("company_id", "price_date", "close_price * if(company_id = 1, 8, 1) close_price")
    assert [r[4] for r in rows(T.sector_price_index(scaled, companies), "price_date")] == pytest.approx([r[4] for r in found])


def test_factsheet_keeps_companies_that_no_other_table_knows(spark, prices):
    companies = spark.createDataFrame([(1, "AA", "A", 1), (9, "ZZ", "Z", None)], "company_id long, ticker string, company_name string, sector_id long")
    sectors = spark.createDataFrame([(1, "Cement")], "sector_id long, sector_name string")
    pl = spark.createDataFrame([(1, 2020, 5.0, 1.0), (1, 2021, None, 2.0)], "company_id long, year int, sales double, net_profit double")
    documents = spark.createDataFrame([(1, "ANNUAL_REPORT", 2020, "b"), (1, "ANNUAL_REPORT", 2020, "a"), (1, "OTHER", 2022, "c"), (1, "ANNUAL_REPORT", None, "0")],
                                      "company_id long, doc_type string, year int, url string")
    points = spark.createDataFrame([(1, "PRO", "b"), (1, "PRO", "B"), (1, "PRO", "b")], "company_id long, type string, description string")
    assert rows(T.company_factsheet(companies, sectors, pl, prices, documents, points), "company_id") == [
        (1, "AA", "A", "Cement", 2021, None, 2.0, DAY(2021, 3, 31), 55.0, "a", ["B", "b"], []),
        (9, "ZZ", "Z", None, None, None, None, None, None, None, [], [])]


@pytest.fixture(scope="module")
def dim(spark):
    return spark.createDataFrame([(1, "AAAAAAA")], "company_id long, ticker string")


def test_restated_figures_list_changes_that_were_set_back(spark, dim):
    sheet = lambda *r: spark.createDataFrame(list(r), "source_file string, row_num long, ticker string, line_item string, fy15 string, fy16 string")
    pl = sheet(("f", 2, "AAAAAAA", "Sales", "5", "7"), ("f", 10, "aaaaaaa", "Revenue", "6", "7.0"), ("g", 1, "AAAAAAA", "Sales", "5", "-"), ("g", 2, "NOBODYX", "Sales", "9", "9"))
    none = sheet(("f", 2, "AAAAAAA", "Notes", None, None))
    assert rows(L.restated_figures(pl, none, none, dim), "year") == [("profitandloss", 1, 2015, "sales", 5.0, 5.0, 3)]


def test_sheet_without_line_items(spark, dim, tmp_path):
    sheet = spark.createDataFrame([("f", 2, "AAAAAAA", "5", "-1"), ("f", 3, "AAAAAAA", "6", "8"), ("f", 4, "NOBODYX", "6", "8")],
                                  "source_file string, row_num long, ticker string, fy15 string, fy16 string")
    load = lambda df, table, name, measure=None: P.load_statement_sheet(spark, df, table, dim, str(tmp_path / name), "f", measure)
    assert load(sheet, "profitandloss", "a")["status"] == "PARTIAL"
    stored = spark.read.parquet(str(tmp_path / "a/profitandloss"))
    assert rows(stored.select("company_id", "year", "sales", "net_profit"), "year") == [(1, 2015, 5.0, None)]
    assert spark.read.parquet(str(tmp_path / "a/_quarantine/profitandloss")).count() == 1
    assert load(sheet, "balancesheet", "b")["status"] == "FAILED"
    assert load(sheet, "balancesheet", "c", "reserves")["rows_inserted"] == 2
    assert load(sheet.drop("ticker"), "profitandloss", "d")["status"] == "FAILED"
    assert load(sheet.drop("fy15", "fy16"), "profitandloss", "e")["status"] == "FAILED"


def test_flat_sheet_with_unknown_header_fails_without_rows(spark, dim, tmp_path):
    sheet = spark.createDataFrame([("f", 2, "AAAAAAA", "2023.0", "1.5"), ("f", 3, "AAAAAAA", "2023.0", "1.5"), ("f", 4, "NOBODYX", "2023", "2")],
                                  "source_file string, row_num long, ticker string, year string, pe_ratio string")
    load = lambda df, name: P.load_flat_sheet(spark, df, "financial_ratios", dim, str(tmp_path / name), "f")
    assert load(sheet, "a")["rows_inserted"] == 2
    assert rows(spark.read.parquet(str(tmp_path / "a/financial_ratios")).select("company_id", "year", "pe_ratio", "pb_ratio"), "year") == [(1, 2023, 1.5, None)] * 2
    failed = load(sheet.withColumnRenamed("pe_ratio", "P/E"), "b")
    assert failed["status"] == "FAILED" and "P/E" in failed["error_message"] and not (tmp_path / "b/financial_ratios").exists()


def test_stored_tables_with_planted_faults(spark, tmp_path):
    spark.createDataFrame([(1, "AA", "A", 5), (2, None, "B", None), (3, None, "C", None)],
                          "company_id long, ticker string, company_name string, sector_id long").write.parquet(str(tmp_path / "companies"))
    spark.createDataFrame([(1, 1, 2020, -1.0), (1, 1, 2020, 3.0), (2, 8, 2020, 3.0)], "id long, company_id long, year int, sales double").write.parquet(
        str(tmp_path / "profitandloss"))
    found = {r[:3]: r[4:] for r in rows(validate_stored(spark, str(tmp_path), str(tmp_path / "report")), "rule_id")}
    assert len(found) == len(checks()) == 52
    assert found["DQ-01", "profitandloss", "id"] == ("failed", 1)
    assert found["DQ-02", "profitandloss", "(company_id, year)"] == ("failed", 1)
    assert found["DQ-03", "profitandloss", "company_id"] == ("failed", 1)
    assert found["DQ-03", "companies", "sector_id"] == ("skipped", None)
    assert found["DQ-06", "profitandloss", "sales"] == ("failed", 1)
    assert found["DQ-14", "companies", "company_name"] == ("passed", 0)
    assert found["DQ-14", "profitandloss", "net_profit"] == ("skipped", None)
    assert found["DQ-15", "companies", "ticker"] == ("failed", 1)
    assert found["DQ-16", "companies", "row_count"] == ("failed", 1)
