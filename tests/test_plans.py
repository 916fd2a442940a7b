"""Plan checks over stored curated tables: pruned scans, pushed filters, no Python in the plan."""

from __future__ import annotations

import re
import tempfile

import pytest

from balancebook.plans import analytics as A
from balancebook.plans import pipeline as P


@pytest.fixture(scope="module")
def tables(spark, odd):
    target = tempfile.mkdtemp(prefix="bb-plans-")
    P.run_full_load(spark, odd, target)
    return P.curated_tables(spark, target)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(plan: str, table: str) -> list[set[str]]:
    out = []
    for m in re.finditer(r"FileScan parquet [^\n]*?Location: [^\n]*?/" + table + r"\][^\n]*?ReadSchema: struct<([^>]*)>",
                         plan):
        out.append({f.split(":")[0] for f in m.group(1).split(",")})
    return out


QUERIES = {
    "q01": (lambda t: A.top_revenue(t["profitandloss"], t["companies"], t["sectors"]),
            "profitandloss", {"company_id", "year", "sales"}),
    "q02": (lambda t: A.top_roe(t["analysis"], t["companies"], t["sectors"]),
            "analysis", {"company_id", "year", "roe", "roce"}),
    "q04": (lambda t: A.sector_profit(t["profitandloss"], t["companies"], t["sectors"]),
            "profitandloss", {"company_id", "year", "net_profit", "opm_percent"}),
    "q09": (lambda t: A.range_52w(t["stock_prices"], t["companies"], t["sectors"]),
            "stock_prices", {"company_id", "price_date", "high_price", "low_price", "close_price"}),
    "q10": (lambda t: A.dividend_leaders(t["profitandloss"], t["financial_ratios"], t["companies"], t["sectors"]),
            "profitandloss", {"company_id", "year", "dividend_payout", "eps", "net_profit"}),
}


@pytest.mark.parametrize("name", list(QUERIES))
def test_scans_read_only_needed_columns(tables, name):
    build, table, allowed = QUERIES[name]
    plan = plan_of(build(tables))
    schemas = read_schemas(plan, table)
    assert schemas, plan
    for cols in schemas:
        assert cols <= allowed, (cols - allowed)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_filters_reach_the_scan(tables):
    df = A.top_margin(tables["profitandloss"], tables["companies"], tables["sectors"])
    plan = df._jdf.queryExecution().sparkPlan().toString()
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", df._jdf.queryExecution().executedPlan().toString() + plan)
    assert any(filters.strip() for filters in pushed), plan


def test_dimensions_are_broadcast(tables):
    plan = plan_of(A.top_revenue(tables["profitandloss"], tables["companies"], tables["sectors"]))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
