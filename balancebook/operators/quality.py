"""Data-quality rules DQ-01 … DQ-16 as DataFrame jobs returning failure rows.

Every rule takes DataFrames (staged or stored) and returns rows of
``rule_id, severity, table_name, column_name, row_identifier, expected,
actual, description, checked_at``; nothing is collected.  Row-level rules over
the same table are evaluated in one pass: each row builds an array of optional
failure structs which is then exploded, so five P&L rules cost one scan, not
five.  Numbers print with exactly two decimals after rounding half away from
zero; ids and years print as integers, a NULL as ``None``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .joins import broadcast_if_small

FAILURE_COLUMNS = ["rule_id", "severity", "table_name", "column_name", "row_identifier",
                   "expected", "actual", "description", "checked_at"]
CRITICAL, WARNING = "CRITICAL", "WARNING"
URL_PATTERN = r"(?idU)^https?://[^\s/$.?#].[^\s]*\z"

# Mandatory columns checked for NULLs: (table, column, severity).
NULL_CHECKS = [
    ("companies", "ticker", CRITICAL), ("companies", "company_name", CRITICAL),
    ("companies", "sector_id", CRITICAL), ("stock_prices", "close_price", CRITICAL),
    ("stock_prices", "price_date", CRITICAL), ("profitandloss", "sales", WARNING),
    ("profitandloss", "net_profit", WARNING), ("balancesheet", "total_assets", WARNING),
]


def fmt2(c: Column | str) -> Column:
    """A number with exactly two decimals after rounding half away from zero."""
    c = F.col(c) if isinstance(c, str) else c
    return F.format_string("%.2f", F.round(c, 2))


def show(c: Column | str) -> Column:
    """A key value as text; NULL prints as ``None``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit("None"))


def cy() -> Column:
    return F.concat(F.lit("company_id="), show("company_id"), F.lit(", year="), show("year"))


def _frame(df: DataFrame, rule_id: str, severity: str | Column, table: str, column: str | Column,
           row_id: Column, expected: Column | str, actual: Column | str, description: Column | str) -> DataFrame:
    def lit(v):
        return v if isinstance(v, Column) else F.lit(v)

    return df.select(
        F.lit(rule_id).alias("rule_id"), lit(severity).alias("severity"), F.lit(table).alias("table_name"),
        lit(column).alias("column_name"), row_id.alias("row_identifier"), lit(expected).alias("expected"),
        lit(actual).alias("actual"), lit(description).alias("description"),
        F.current_timestamp().alias("checked_at"),
    )


def empty_failures(spark) -> DataFrame:
    schema = ", ".join(f"{c} string" for c in FAILURE_COLUMNS[:-1]) + ", checked_at timestamp"
    return spark.createDataFrame([], schema)


# ---------------------------------------------------------------------------
# Key rules
# ---------------------------------------------------------------------------


def pk_unique(df: DataFrame, table: str, key: str) -> DataFrame:
    """DQ-01: one CRITICAL failure per key value held by two or more rows (NULL is a value)."""
    dup = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return _frame(dup, "DQ-01", CRITICAL, table, key, show(key), "unique",
                  F.concat(F.lit("count="), F.col("n").cast("string")),
                  F.concat(F.lit(f"{table}.{key} value "), show(key), F.lit(" occurs "), F.col("n").cast("string"),
                           F.lit(" times")))


def company_year_unique(df: DataFrame, table: str) -> DataFrame:
    """DQ-02: one CRITICAL failure per (company_id, year) pair held by two or more rows."""
    dup = df.groupBy("company_id", "year").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return _frame(dup, "DQ-02", CRITICAL, table, "(company_id, year)", cy(), "unique pair",
                  F.concat(F.lit("count="), F.col("n").cast("string")),
                  F.concat(F.lit(f"{table} repeats "), cy()))


def foreign_key(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                table: str, parent_table: str, column: str | None = None) -> DataFrame:
    """DQ-03: one CRITICAL failure per child row whose non-NULL reference has no parent."""
    keys = broadcast_if_small(parent.select(F.col(parent_col).alias("_k")).where(F.col("_k").isNotNull()).distinct())
    orphans = child.where(F.col(child_col).isNotNull()).join(
        keys, child[child_col] == keys["_k"], "left_anti")
    return _frame(orphans, "DQ-03", CRITICAL, table, column or child_col, show(child_col),
                  f"exists in {parent_table}.{parent_col}", "no matching parent row",
                  F.concat(F.lit(f"{table}.{column or child_col}="), show(child_col),
                           F.lit(f" has no row in {parent_table}")))


def duplicates(df: DataFrame, table: str, keys: list[str], nulls: bool = False) -> DataFrame:
    """DQ-15: one CRITICAL failure per natural-key value held by two or more rows; NULL is a value only with ``nulls``."""
    present = df if nulls else df.dropna(subset=keys)
    dup = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = []
    for i, k in enumerate(keys):
        parts += ([F.lit(", ")] if i else []) + [F.lit(f"{k}="), show(k)]
    ident = F.concat(*parts)
    return _frame(dup, "DQ-15", CRITICAL, table, ", ".join(keys), ident, "unique",
                  F.concat(F.lit("count="), F.col("n").cast("string")),
                  F.concat(F.lit(f"{table} holds the natural key "), ident, F.lit(" more than once")))


# ---------------------------------------------------------------------------
# Row rules (one pass per table)
# ---------------------------------------------------------------------------


@dataclass
class RowRule:
    rule_id: str
    severity: str
    table: str
    column: str
    fails: Column
    row_id: Column
    expected: Column
    actual: Column
    description: Column


def row_failures(df: DataFrame, rules: list[RowRule]) -> DataFrame:
    """Evaluate several row rules over one scan of ``df`` and return their failures."""
    structs = [
        F.when(r.fails, F.struct(
            F.lit(r.rule_id).alias("rule_id"), F.lit(r.severity).alias("severity"),
            F.lit(r.table).alias("table_name"), F.lit(r.column).alias("column_name"),
            r.row_id.alias("row_identifier"), r.expected.alias("expected"), r.actual.alias("actual"),
            r.description.alias("description"),
        ))
        for r in rules
    ]
    hits = df.select(F.explode(F.array_compact(F.array(*structs))).alias("_f"))
    return hits.select("_f.*", F.current_timestamp().alias("checked_at"))


def _notnull(*cols: str) -> Column:
    out = F.lit(True)
    for c in cols:
        out = out & F.col(c).isNotNull()
    return out


def balance_sheet_rule(tol: float = 0.01) -> RowRule:
    """DQ-04: assets and liabilities differ by more than ``tol`` of assets."""
    a, liab = F.col("total_assets"), F.col("total_liabilities")
    ratio = F.try_divide(F.abs(a - liab), F.abs(a))
    fails = _notnull("total_assets", "total_liabilities") & (a != 0) & (ratio > tol)
    return RowRule("DQ-04", CRITICAL, "balancesheet", "total_assets vs total_liabilities", fails, cy(),
                   F.lit(f"assets ≈ liabilities (within {tol * 100:g}%)"),
                   F.concat(F.lit("diff="), fmt2(ratio * 100), F.lit("%  assets="), fmt2(a), F.lit("  liab="),
                            fmt2(liab)),
                   F.lit("total assets and total liabilities do not balance"))


def operating_margin_rule(tol: float = 1.0) -> RowRule:
    """DQ-05: stored operating margin differs from operating profit / sales by over ``tol`` points."""
    computed = F.try_divide(F.col("operating_profit"), F.col("sales")) * 100
    fails = _notnull("sales", "operating_profit", "opm_percent") & (F.col("sales") != 0) & (
        F.abs(computed - F.col("opm_percent")) > tol)
    return RowRule("DQ-05", WARNING, "profitandloss", "opm_percent", fails, cy(),
                   F.concat(F.lit("computed="), fmt2(computed), F.lit("%")),
                   F.concat(F.lit("stored="), fmt2("opm_percent"), F.lit("%")),
                   F.concat(F.lit("operating margin "), fmt2("opm_percent"), F.lit("% disagrees with "),
                            fmt2(computed), F.lit("% from operating profit over sales")))


def positive_sales_rule() -> RowRule:
    """DQ-06: sales are zero or negative."""
    return RowRule("DQ-06", CRITICAL, "profitandloss", "sales", F.col("sales") <= 0, cy(), F.lit("> 0"),
                   fmt2("sales"), F.concat(F.lit("sales of "), fmt2("sales"), F.lit(" are not positive")))


def net_cash_rule(tol: float = 0.05) -> RowRule:
    """DQ-07: operating + investing + financing differs from net cash flow by over ``tol``."""
    s = F.col("cash_from_operating") + F.col("cash_from_investing") + F.col("cash_from_financing")
    n = F.col("net_cash_flow")
    d = F.when(n == 0, F.lit(1.0)).otherwise(F.abs(n))
    fails = _notnull("cash_from_operating", "cash_from_investing", "cash_from_financing", "net_cash_flow") & (
        F.abs(s - n) / d > tol)
    return RowRule("DQ-07", WARNING, "cashflow", "net_cash_flow", fails, cy(),
                   F.concat(F.lit("sum="), fmt2(s)), F.concat(F.lit("stored="), fmt2(n)),
                   F.lit("net cash flow does not equal the sum of the three activities"))


def tax_rate_rule(low: float = -10, high: float = 100) -> RowRule:
    """DQ-08: tax rate outside [low, high]."""
    t = F.col("tax_percent")
    return RowRule("DQ-08", WARNING, "profitandloss", "tax_percent", (t < low) | (t > high), cy(),
                   F.lit(f"between {low:g} and {high:g}"), fmt2(t),
                   F.concat(F.lit("tax rate "), fmt2(t), F.lit("% is out of range")))


def dividend_rule() -> RowRule:
    """DQ-09: negative dividend payout."""
    return RowRule("DQ-09", WARNING, "profitandloss", "dividend_payout", F.col("dividend_payout") < 0, cy(),
                   F.lit(">= 0"), fmt2("dividend_payout"),
                   F.concat(F.lit("dividend payout "), fmt2("dividend_payout"), F.lit(" is negative")))


def eps_sign_rule() -> RowRule:
    """DQ-11: EPS and net profit have opposite signs (a zero passes)."""
    fails = _notnull("net_profit", "eps") & (F.col("net_profit") * F.col("eps") < 0)
    return RowRule("DQ-11", WARNING, "profitandloss", "eps", fails, cy(), F.lit("same sign as net_profit"),
                   F.concat(F.lit("net_profit="), fmt2("net_profit"), F.lit(", eps="), fmt2("eps")),
                   F.lit("earnings per share and net profit have opposite signs"))


def url_rule(id_col: str = "id") -> RowRule:
    """DQ-10: a non-NULL URL that is not a structurally valid http(s) address."""
    fails = F.col("url").isNotNull() & ~F.col("url").rlike(URL_PATTERN)
    ident = F.concat(F.lit("id="), show(id_col))
    return RowRule("DQ-10", WARNING, "documents", "url", fails, ident, F.lit("valid http/https URL"),
                   F.substring("url", 1, 120), F.concat(F.lit("malformed URL in document "), ident))


def ohlc_rule() -> RowRule:
    """DQ-13: inconsistent high, low, open and close; every broken comparison is listed."""
    o, h, lo, c = (F.col(x) for x in ("open_price", "high_price", "low_price", "close_price"))
    checks = [
        (h < lo, "high", h, "<", "low", lo), (h < o, "high", h, "<", "open", o),
        (h < c, "high", h, "<", "close", c), (lo > o, "low", lo, ">", "open", o),
        (lo > c, "low", lo, ">", "close", c),
    ]
    parts = [F.when(cond, F.concat(F.lit(f"{a}("), fmt2(x), F.lit(f") {op} {b}("), fmt2(y), F.lit(")")))
             for cond, a, x, op, b, y in checks]
    actual = F.concat_ws("; ", *parts)
    any_fail = checks[0][0]
    for ch in checks[1:]:
        any_fail = any_fail | ch[0]
    fails = _notnull("open_price", "high_price", "low_price", "close_price") & any_fail
    ident = F.concat(F.lit("company_id="), show("company_id"), F.lit(", date="),
                     F.date_format("price_date", "yyyy-MM-dd"))
    return RowRule("DQ-13", CRITICAL, "stock_prices", "OHLC", fails, ident,
                   F.lit("high >= open/close/low; low <= open/close"), actual,
                   F.concat(F.lit("inconsistent OHLC for "), ident))


# ---------------------------------------------------------------------------
# Table-level rules
# ---------------------------------------------------------------------------


def year_coverage(df: DataFrame, table: str, min_years: int = 3) -> DataFrame:
    """DQ-12: companies present in ``table`` with fewer than ``min_years`` distinct non-NULL years."""
    cov = df.groupBy("company_id").agg(F.count_distinct("year").alias("n")).where(F.col("n") < min_years)
    ident = F.concat(F.lit("company_id="), show("company_id"))
    return _frame(cov, "DQ-12", WARNING, table, "year", ident, f">= {min_years} years",
                  F.concat(F.col("n").cast("string"), F.lit(" years")),
                  F.concat(F.lit(f"too few years in {table} for "), ident))


def null_values(tables: dict[str, DataFrame], checks: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """DQ-14: one failure per checked column holding NULLs; one aggregate per table."""
    checks = checks or NULL_CHECKS
    frames = []
    for table in dict.fromkeys(t for t, _, _ in checks):
        cols = [(c, s) for t, c, s in checks if t == table]
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c, _ in cols])
        long = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(s).alias("severity"), F.col(c).alias("n"))
            for c, s in cols
        ])).alias("_c")).select("_c.*").where("n > 0")
        frames.append(_frame(long, "DQ-14", F.col("severity"), table, F.col("column_name"), F.lit("multiple"),
                             "0 nulls", F.concat(F.col("n").cast("string"), F.lit(" null(s)")),
                             F.concat(F.col("n").cast("string"), F.lit(f" NULL value(s) in {table}."),
                                      F.col("column_name"))))
    return _union(frames)


def completeness(tables: dict[str, DataFrame], minimums: dict[str, int]) -> DataFrame:
    """DQ-16: tables with fewer rows than their expected minimum."""
    frames = []
    for table, minimum in minimums.items():
        n = tables[table].agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < minimum)
        frames.append(_frame(n, "DQ-16", WARNING, table, "row_count", F.lit("table-level"),
                             f">= {minimum} rows", F.concat(F.col("n").cast("string"), F.lit(" rows")),
                             F.concat(F.lit(f"{table} has "), F.col("n").cast("string"),
                                      F.lit(f" rows, fewer than {minimum}"))))
    return _union(frames)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def summarize(failures: DataFrame) -> DataFrame:
    """Failures in total and per rule; the total row (rule_id NULL) exists even with no failures.

    ``rollup`` gives the per-rule rows and the grand total in one aggregate;
    on an empty input it yields no total, so a zero row is unioned in and the
    two are merged by rule.
    """
    counted = failures.rollup("rule_id").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_if(F.col("severity") == CRITICAL).alias("critical"),
        F.count_if(F.col("severity") == WARNING).alias("warning"),
        F.grouping("rule_id").alias("_total"),
    )
    spark = failures.sparkSession
    zero = spark.createDataFrame([(None, 0, 0, 0, 1)],
                                 "rule_id string, failures bigint, critical bigint, warning bigint, _total tinyint")
    merged = counted.unionByName(zero.select(*[zero[c].cast(counted.schema[c].dataType).alias(c)
                                               for c in counted.columns]))
    out = merged.groupBy("rule_id", "_total").agg(
        F.sum("failures").alias("failures"), F.sum("critical").alias("critical"), F.sum("warning").alias("warning"))
    return out.select("rule_id", *[F.col(c).cast("long").alias(c) for c in ("failures", "critical", "warning")]) \
        .orderBy(F.asc_nulls_first("rule_id"))
