"""Jobs with reference SQL: the Spark job and the DuckDB query return the same rows."""

from __future__ import annotations

import duckdb
import pytest

from balancebook.plans import jobs
from balancebook.plans import reference_sql as S

from .compare import assert_same_rows

CASES = {
    "rename_headers": (jobs.rename_headers, S.HEADER_TARGETS_SQL),
    "unpivot_years": (jobs.unpivot_years, S.YEAR_CELLS_SQL),
    "clean_missing": (jobs.clean_missing, S.MISSING_CELLS_SQL),
    "clean_ticker": (jobs.clean_ticker, S.CANONICAL_TICKERS_SQL),
    "dedup_keep_first": (jobs.dedup_keep_first, S.FIRST_ROW_PER_TICKER_SQL),
    "coerce_dates": (jobs.coerce_dates, S.FEED_DATES_SQL),
    "coerce_numbers": (jobs.coerce_numbers, S.FEED_NUMBERS_SQL),
    "clean_percentage": (jobs.clean_percentage, S.PERCENT_CELLS_SQL),
    "project_to_schema": (jobs.project_to_schema, S.RATIO_SHEET_PROJECTED_SQL),
}
SHEETS = ["company_master", "pl_sheet", "price_feed", "ratio_sheet"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for name in SHEETS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).df()


@pytest.mark.parametrize("name", list(CASES))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, sf001, odd, name, which):
    folder = sf001 if which == "sf0.01" else odd
    job, sql = CASES[name]
    actual = job(spark, folder).toPandas()
    expected = duck(folder, sql)
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected)
