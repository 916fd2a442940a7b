"""Data-quality rules against brute-force versions, and on literal passing/failing rows."""

from __future__ import annotations

from collections import Counter

import pytest

from balancebook.operators import quality as Q
from balancebook.plans import jobs

COLS = ["rule_id", "severity", "table_name", "column_name", "row_identifier", "expected", "actual"]


def _got(df):
    return Counter(tuple(r[c] for c in COLS) for r in df.collect())


def test_run_all_is_the_union_and_summary_adds_up(spark, sf001, shared_loads):
    every = Counter()
    for job in (jobs.dq01_pk_unique, jobs.dq02_company_year_unique, jobs.dq03_foreign_key, jobs.dq04_balance_sheet,
                jobs.dq05_operating_margin, jobs.dq06_positive_sales, jobs.dq07_net_cash, jobs.dq08_tax_rate,
                jobs.dq09_dividend, jobs.dq10_url, jobs.dq11_eps_sign, jobs.dq12_year_coverage, jobs.dq13_ohlc,
                jobs.dq14_nulls, jobs.dq15_duplicates, jobs.dq16_completeness):
        every += _got(job(spark, sf001))
    assert _got(jobs.dq_run_all(spark, sf001)) == every
    summary = {r.rule_id: r for r in jobs.dq_summary(spark, sf001).collect()}
    total = summary.pop(None)
    assert total.failures == sum(every.values())
    assert total.failures == sum(r.failures for r in summary.values())
    assert total.critical + total.warning == total.failures
    per_rule = Counter()
    for key, n in every.items():
        per_rule[key[0]] += n
    assert {k: v.failures for k, v in summary.items()} == dict(per_rule)


# A row that keeps a rule exactly, and changes of it that break the rule or leave it untestable.
KEY = {"id": 5, "company_id": 8, "year": 2019}
RULE_ROWS = [
    (Q.balance_sheet_rule, {"total_assets": 6400.0, "total_liabilities": 6400.0}, [{"total_liabilities": 3200.0}], [{"total_assets": None}]),
    (Q.operating_margin_rule, {"sales": 640.0, "operating_profit": 160.0, "opm_percent": 25.0}, [{"opm_percent": 75.0}], [{"sales": 0.0}]),
    (Q.positive_sales_rule, {"sales": 0.25}, [{"sales": 0.0}, {"sales": -0.25}], [{"sales": None}]),
    (Q.net_cash_rule, {"cash_from_operating": 64.0, "cash_from_investing": -16.0, "cash_from_financing": 8.0, "net_cash_flow": 56.0},
     [{"net_cash_flow": -56.0}], [{"net_cash_flow": None}]),
    (Q.tax_rate_rule, {"tax_percent": 31.0}, [{"tax_percent": 310.0}], [{"tax_percent": None}]),
    (Q.dividend_rule, {"dividend_payout": 12.0}, [{"dividend_payout": -0.5}], [{"dividend_payout": None}]),
    (Q.eps_sign_rule, {"net_profit": 77.0, "eps": 3.0}, [{"eps": -3.0}], [{"net_profit": None}]),
]


@pytest.mark.parametrize("rule, row, breaking, untestable", RULE_ROWS, ids=lambda x: getattr(x, "__name__", ""))
def test_rule_flags_only_broken_rows(spark, rule, row, breaking, untestable):
    schema = "id long, company_id long, year int, " + ", ".join(f"{c} double" for c in row)
    failures = lambda changes: Q.row_failures(spark.createDataFrame([tuple((KEY | row | c).values()) for c in changes], schema), [rule()]).count()
    assert failures([{}, *untestable]) == 0
    assert failures([{}, *breaking, *untestable]) == len(breaking)


def test_summary_of_no_failures_has_a_zero_total(spark):
    rows = Q.summarize(Q.empty_failures(spark)).collect()
    assert [(r.rule_id, r.failures, r.critical, r.warning) for r in rows] == [(None, 0, 0, 0)]
