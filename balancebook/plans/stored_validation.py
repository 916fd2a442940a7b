"""Validate a stored set of curated tables: every data-quality rule on every table it fits.

Checks whose table or columns are absent are skipped and listed; failures never stop the run.  Row rules of one
table share a scan, and all failure rows go to one report, from which the results are counted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as Q
from ..schema import CHILD_TABLES, MIN_ROWS, TABLES
from ..session import path_exists
from ..sources import sinks

ANNUAL_TABLES = ["profitandloss", "balancesheet", "cashflow", "analysis", "financial_ratios"]
NATURAL_KEYS = {"companies": ["ticker"], "stock_prices": ["company_id", "price_date"],
                **{t: ["company_id", "year"] for t in ANNUAL_TABLES if t != "analysis"}}

#: Row rules with the columns that they read.
ROW_RULES = [
    (Q.balance_sheet_rule, ["company_id", "year", "total_assets", "total_liabilities"]),
    (Q.operating_margin_rule, ["company_id", "year", "sales", "operating_profit", "opm_percent"]),
    (Q.positive_sales_rule, ["company_id", "year", "sales"]),
    (Q.net_cash_rule, ["company_id", "year", "cash_from_operating", "cash_from_investing", "cash_from_financing", "net_cash_flow"]),
    (Q.tax_rate_rule, ["company_id", "year", "tax_percent"]),
    (Q.dividend_rule, ["company_id", "year", "dividend_payout"]),
    (Q.url_rule, ["id", "url"]),
    (Q.eps_sign_rule, ["company_id", "year", "eps", "net_profit"]),
    (Q.ohlc_rule, ["company_id", "price_date", "open_price", "high_price", "low_price", "close_price"]),
]


@dataclass
class Check:
    """One rule on one table: what it needs, and its failures (or a row rule, evaluated with the table's others)."""

    rule_id: str
    table: str
    column: str
    severity: str
    needs: dict[str, list[str]]
    failures: Callable[[dict[str, DataFrame]], DataFrame] | None = None
    row_rule: Q.RowRule | None = None


def checks() -> list[Check]:
    """All checks, in rule order."""
    key = lambda t: "company_id" if t == "companies" else "id"
    out = [Check("DQ-01", t, key(t), Q.CRITICAL, {t: [key(t)]}, lambda s, t=t: Q.pk_unique(s[t], t, key(t)))
           for t in ["companies", *CHILD_TABLES] if t != "analysis"]
    out += [Check("DQ-02", t, "(company_id, year)", Q.CRITICAL, {t: ["company_id", "year"]},
                  lambda s, t=t: Q.company_year_unique(s[t], t)) for t in ANNUAL_TABLES]
    for child, column, parent in [("companies", "sector_id", "sectors"), *((t, "company_id", "companies") for t in CHILD_TABLES)]:
        out.append(Check("DQ-03", child, column, Q.CRITICAL, {child: [column], parent: [column]},
                         lambda s, c=child, k=column, p=parent: Q.foreign_key(s[c], k, s[p], k, c, p)))
    for make, columns in ROW_RULES:
        rule = make()
        out.append(Check(rule.rule_id, rule.table, rule.column, rule.severity, {rule.table: columns}, row_rule=rule))
    out.append(Check("DQ-12", "profitandloss", "year", Q.WARNING, {"profitandloss": ["company_id", "year"]},
                     lambda s: Q.year_coverage(s["profitandloss"], "profitandloss")))
    out += [Check("DQ-14", t, c, severity, {t: [c]}, lambda s, n=(t, c, severity): Q.null_values(s, [n]))
            for t, c, severity in Q.NULL_CHECKS]
    out += [Check("DQ-15", t, ", ".join(keys), Q.CRITICAL, {t: keys}, lambda s, t=t, k=keys: Q.duplicates(s[t], t, k, nulls=True))
            for t, keys in NATURAL_KEYS.items()]
    out += [Check("DQ-16", t, "row_count", Q.WARNING, {t: []}, lambda s, t=t, n=n: Q.completeness(s, {t: n}))
            for t, n in MIN_ROWS.items()]
    return sorted(out, key=lambda c: c.rule_id)


def stored_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The curated tables that a folder holds."""
    return {t: spark.read.parquet(f"{folder}/{t}") for t in TABLES if path_exists(spark, f"{folder}/{t}")}


def validate_stored(spark: SparkSession, folder: str, report_path: str) -> DataFrame:
    """Run all checks on the tables in ``folder``; write their failures to ``report_path``; one result row per check.

    ``state`` is passed, failed or skipped; ``failures`` counts failure rows and is NULL for skipped checks.
    """
    tables = stored_tables(spark, folder)
    able = lambda c: all(t in tables and set(columns) <= set(tables[t].columns) for t, columns in c.needs.items())
    listed = [(c, able(c)) for c in checks()]
    ready = [c for c, runs in listed if runs]
    frames = [c.failures(tables) for c in ready if c.failures]
    for name in dict.fromkeys(c.table for c in ready if c.row_rule):
        frames.append(Q.row_failures(tables[name], [c.row_rule for c in ready if c.row_rule and c.table == name]))
    failures = Q.empty_failures(spark)
    for frame in frames:
        failures = failures.unionByName(frame)
    sinks.write_failures_csv(failures, report_path)

    keys = ["rule_id", "table_name", "column_name"]
    found = sinks.read_failures_csv(spark, report_path).groupBy(*keys).agg(F.count("*").alias("found"))
    results = spark.createDataFrame([(c.rule_id, c.table, c.column, c.severity, runs) for c, runs in listed],
                                    "rule_id string, table_name string, column_name string, severity string, ran boolean")
    count = F.when(F.col("ran"), F.coalesce("found", F.lit(0)))
    state = F.when(~F.col("ran"), "skipped").when(F.col("found") > 0, "failed").otherwise("passed")
    return results.join(found, keys, "left").select(*keys, "severity", state.alias("state"), count.cast("long").alias("failures"))
