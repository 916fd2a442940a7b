"""Runnable jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` is a folder holding the raw sheet tables as Parquet
(``sector_list``, ``company_master``, ``pl_sheet``, ``bs_sheet``, ``cf_sheet``,
``price_feed``, ``analysis_sheet``, ``ratio_sheet``, ``filing_index``,
``pros_cons``).  Jobs that write tables or reports do so in a fresh folder
under the session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import cleaning as C
from ..operators import contracts as K
from ..operators import quality as Q
from ..operators import reshape as R
from ..operators.ordering import first_per_key, number_in_order
from ..schema import (CHILD_TABLES, FINANCIAL_RATIOS, MIN_ROWS, PL_LABELS, PROFITANDLOSS, SOURCE_ORDER,
                      STOCK_PRICES, TABLES)
from ..session import checkpoint_df, new_run_dir
from ..sources import sinks
from ..sources.tables import read_table
from . import analytics as A
from . import load_faults
from . import loads as L
from . import pipeline as P
from . import price_history, screens
from . import trends as T
from .raw import RawLoads

# ---------------------------------------------------------------------------
# Analytics
# ---------------------------------------------------------------------------


def latest_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each company's P&L row for its own latest fiscal year."""
    return A.latest_year(RawLoads(spark, source_dir).pl)


def top_revenue(spark, source_dir):
    r = RawLoads(spark, source_dir)
    return A.top_revenue(r.pl, r.companies, r.sectors)


def top_roe(spark, source_dir):
    r = RawLoads(spark, source_dir)
    return A.top_roe(r.analysis, r.companies, r.sectors)


def top_margin(spark, source_dir):
    r = RawLoads(spark, source_dir)
    return A.top_margin(r.pl, r.companies, r.sectors)


def sector_profit(spark, source_dir):
    r = RawLoads(spark, source_dir)
    return A.sector_profit(r.pl, r.companies, r.sectors)


def revenue_cagr(spark, source_dir):
    r = RawLoads(spark, source_dir)
    return A.revenue_cagr(r.pl, r.companies, r.sectors)


def top_eps(spark, source_dir):
    r = RawLoads(spark, source_dir)
    return A.top_eps(r.pl, r.companies, r.sectors)


def high_leverage(spark, source_dir):
    r = RawLoads(spark, source_dir)
    return A.high_leverage(r.analysis, r.bs, r.companies, r.sectors)


def cash_rich(spark, source_dir):
    r = RawLoads(spark, source_dir)
    return A.cash_rich(r.cf, r.bs, r.companies, r.sectors)


def range_52w(spark, source_dir):
    r = RawLoads(spark, source_dir)
    return A.range_52w(r.prices, r.companies, r.sectors)


def dividend_leaders(spark, source_dir):
    r = RawLoads(spark, source_dir)
    return A.dividend_leaders(r.pl, r.ratios, r.companies, r.sectors)


def company_year_panel(spark, source_dir):
    r = RawLoads(spark, source_dir)
    return A.company_year_panel(r.pl, r.bs, r.cf, r.analysis, r.ratios, r.companies)


def price_volatility(spark, source_dir):
    """Yearly price return and annualised volatility per company."""
    r = RawLoads(spark, source_dir)
    return A.price_volatility(r.prices, r.companies)


def sector_opm_quantiles(spark, source_dir):
    r = RawLoads(spark, source_dir)
    return A.sector_opm_quantiles(r.pl, r.companies)


def daily_pe(spark, source_dir):
    """Price-earnings ratio per company and trading day."""
    r = RawLoads(spark, source_dir)
    return T.daily_pe(r.prices, r.pl)


def profit_growth_runs(spark, source_dir):
    """Each company's longest run of years with rising profit."""
    return T.profit_growth_runs(RawLoads(spark, source_dir).pl)


def rating_outcomes(spark, source_dir):
    """How rated shares did in the year after the rating."""
    r = RawLoads(spark, source_dir)
    return T.rating_outcomes(r.analysis, r.prices)


def sector_price_index(spark, source_dir):
    """Equal-weighted daily price index per sector."""
    r = RawLoads(spark, source_dir)
    return T.sector_price_index(r.prices, r.companies)


def sector_year_rollup(spark, source_dir):
    """Sales and profit totals per sector and fiscal year."""
    r = RawLoads(spark, source_dir)
    return T.sector_year_rollup(A.company_year_panel(r.pl, r.bs, r.cf, r.analysis, r.ratios, r.companies), r.sectors)


def company_factsheet(spark, source_dir):
    """One factsheet row per company."""
    r = RawLoads(spark, source_dir)
    return T.company_factsheet(r.companies, r.sectors, r.pl, r.prices, r.documents, r.proscons)


def free_cash_flow(spark, source_dir):
    """Free cash flow per company and year, ranked within the year."""
    r = RawLoads(spark, source_dir)
    return screens.free_cash_flow(r.cf, r.bs, r.pl)


def financial_strength(spark, source_dir):
    """Nine signals of financial strength per company and year."""
    r = RawLoads(spark, source_dir)
    return screens.financial_strength(r.pl, r.bs, r.cf, r.analysis)


def peer_comparison(spark, source_dir):
    """Every company's place in its sector by margin, return, debt and valuation."""
    return screens.peer_comparison(company_year_panel(spark, source_dir))


def yield_comparison(spark, source_dir):
    """Dividend and earnings yields, as reported and as prices and statements give them."""
    r = RawLoads(spark, source_dir)
    return screens.yield_comparison(r.ratios, r.pl, r.prices)


def price_trends(spark, source_dir):
    """Days on which a share's trend turned."""
    return price_history.price_trends(RawLoads(spark, source_dir).prices)


def price_gaps(spark, source_dir):
    """Stretches of trading days for which a company's prices are missing."""
    return price_history.price_gaps(RawLoads(spark, source_dir).prices)


def price_versions(spark, source_dir):
    """Every version of each daily price, with the time it held."""
    r = RawLoads(spark, source_dir)
    return price_history.price_versions(r.sheet("price_feed"), r.company_dim)


def missing_companies(spark, source_dir):
    """Companies that the load left out, with the reason and the rows lost with them."""
    r = RawLoads(spark, source_dir)
    return load_faults.missing_companies({name: r.sheet(name) for name in load_faults.SHEETS}, r.companies, r.companies_staged)


def unreadable_cells(spark, source_dir):
    """Raw cells that the loads can't read, with their place."""
    r = RawLoads(spark, source_dir)
    return load_faults.unreadable_cells({name: r.sheet(name) for name in load_faults.SHEETS})


def restated_figures(spark, source_dir):
    """Statement figures reported with different values."""
    r = RawLoads(spark, source_dir)
    return L.restated_figures(r.sheet("pl_sheet"), r.sheet("bs_sheet"), r.sheet("cf_sheet"), r.company_dim)


# ---------------------------------------------------------------------------
# Cleansing jobs over the raw sheets
# ---------------------------------------------------------------------------

COMPANY_TEXT = ["ticker", "company_name", "sector", "isin", "bse_code", "nse_code", "market_cap",
                "website", "listing_date"]


def _sheet(spark, source_dir, name):
    return RawLoads(spark, source_dir).sheet(name)


def clean_missing(spark, source_dir):
    """Missing cells of the company sheet become NULL; the rest stripped text."""
    df = _sheet(spark, source_dir, "company_master")
    for c in COMPANY_TEXT:
        df = C.clean_missing(df, c)
    return df.select(*SOURCE_ORDER, *COMPANY_TEXT)


def clean_fiscal_year(spark, source_dir):
    df = _sheet(spark, source_dir, "analysis_sheet").select(*SOURCE_ORDER, F.col("year").alias("raw"))
    return C.clean_fiscal_year(df, "raw", "fiscal_year")


def clean_ticker(spark, source_dir):
    df = _sheet(spark, source_dir, "company_master").select(*SOURCE_ORDER, F.col("ticker").alias("raw"))
    return C.clean_ticker(df, "raw", "ticker")


def clean_company_name(spark, source_dir):
    df = _sheet(spark, source_dir, "company_master").select(*SOURCE_ORDER, F.col("company_name").alias("raw"))
    return C.clean_company_name(df, "raw", "company_name")


PERCENT_LINES = ["OPM %", "Tax %", "Dividend Payout %"]


def clean_percentage(spark, source_dir):
    """Percent cells of the P&L percentage lines, one row per line and value column."""
    df = _sheet(spark, source_dir, "pl_sheet").where(F.col("line_item").isin(PERCENT_LINES))
    value_cols = [c for c in df.columns if c not in ("source_file", "row_num", "ticker", "line_item")]
    long = df.select(*SOURCE_ORDER, *[F.col(c).cast("string") for c in value_cols]).unpivot(
        SOURCE_ORDER, value_cols, "column_name", "raw")
    return C.clean_percentage(long, "raw", "value")


def clean_currency(spark, source_dir):
    df = _sheet(spark, source_dir, "company_master").select(*SOURCE_ORDER, F.col("market_cap").alias("raw"))
    df = C.clean_currency(df, "raw", "value", scale=1.0)
    return C.clean_currency(df, "raw", "value_x10", scale=10.0)


def clean_text(spark, source_dir):
    df = _sheet(spark, source_dir, "pros_cons").select(*SOURCE_ORDER, "description")
    df = C.clean_text(df, "description", "description_20", max_length=20)
    df = C.clean_text(df, "description", "description")
    return df.select(*SOURCE_ORDER, "description", "description_20")


def clean_url(spark, source_dir):
    df = _sheet(spark, source_dir, "company_master").select(*SOURCE_ORDER, F.col("website").alias("raw"))
    return C.clean_url(df, "raw", "url")


def coerce_dates(spark, source_dir):
    df = _sheet(spark, source_dir, "price_feed").select(*SOURCE_ORDER, F.col("trade_date").alias("raw"))
    return C.coerce_dates(df, "raw", "price_date")


def coerce_numbers(spark, source_dir):
    df = _sheet(spark, source_dir, "price_feed").select(*SOURCE_ORDER, "open", "high", "low", "close",
                                                         "adj_close", "volume")
    for c in ("open", "high", "low", "close", "adj_close"):
        df = C.coerce_double(df, c)
    return C.coerce_long(df, "volume")


# ---------------------------------------------------------------------------
# Reshape operators
# ---------------------------------------------------------------------------


def rename_headers(spark, source_dir):
    df = _sheet(spark, source_dir, "pl_sheet")
    return R.rename_headers(df, "line_item", PL_LABELS, "target").select(*SOURCE_ORDER, "line_item", "target")


def unpivot_years(spark, source_dir):
    df = _sheet(spark, source_dir, "pl_sheet")
    return R.unpivot_years(df, [*SOURCE_ORDER, "ticker", "line_item"], "value")


def resolve_company_id(spark, source_dir):
    r = RawLoads(spark, source_dir)
    return R.resolve_company_id(r.sheet("pl_sheet"), r.company_dim).select(*SOURCE_ORDER, "ticker", "company_id")


def drop_incomplete_prices(spark, source_dir) -> tuple[DataFrame, DataFrame]:
    """Price rows with a company, date and close, and a one-row count of the dropped rows."""
    r = RawLoads(spark, source_dir)
    typed = checkpoint_df(L.clean_prices(r.sheet("price_feed"), r.company_dim).select(
        *SOURCE_ORDER, "company_id", "price_date", "close_price"))
    kept, dropped = R.drop_incomplete(typed, ["company_id", "price_date", "close_price"])
    return kept.select(typed.columns), dropped.agg(F.count(F.lit(1)).alias("dropped_rows"))


def drop_incomplete(spark, source_dir):
    """The complete price rows; the number of the others is written to ``dropped_rows`` in the run's folder."""
    kept, dropped = drop_incomplete_prices(spark, source_dir)
    dropped.write.parquet(f"{new_run_dir(spark, 'drop-incomplete')}/dropped_rows")
    return kept


def dedup_keep_first(spark, source_dir):
    df = C.clean_ticker(_sheet(spark, source_dir, "company_master").select(*SOURCE_ORDER, "ticker"), "ticker")
    return first_per_key(df, ["ticker"]).select(*SOURCE_ORDER, "ticker")


def project_to_schema(spark, source_dir):
    df = _sheet(spark, source_dir, "ratio_sheet")
    projected = R.project_to_schema(df, FINANCIAL_RATIOS, stored=True)
    # Present columns keep their text; absent ones are typed NULLs of the table.
    return projected


# ---------------------------------------------------------------------------
# Contracts
# ---------------------------------------------------------------------------


def enforce_checks(spark, source_dir):
    r = RawLoads(spark, source_dir)
    staged = r.unchecked("stock_prices")
    _, rejected = K.enforce_checks(staged, STOCK_PRICES.rules)
    return rejected.select("company_id", "price_date", "violations")


def enforce_unique(spark, source_dir):
    r = RawLoads(spark, source_dir)
    staged = r.unchecked("documents")
    _, rejected = K.enforce_unique(staged, ["url"], SOURCE_ORDER)
    return rejected.select(*SOURCE_ORDER, "url")


def enforce_foreign_keys(spark, source_dir):
    r = RawLoads(spark, source_dir)
    child = C.clean_ticker(r.sheet("filing_index").select(*SOURCE_ORDER, "ticker"), "ticker")
    _, orphans = K.enforce_foreign_keys(child, "ticker", r.company_dim, "ticker")
    return orphans.select(*SOURCE_ORDER, "ticker")


def assign_keys(spark, source_dir, stored_max: int = 1000):
    r = RawLoads(spark, source_dir)
    new_rows = r.documents_staged.rows.where(F.size(L.VIOLATIONS) == 0)
    return K.assign_keys(new_rows, SOURCE_ORDER, stored_max).select("url", "id")


def apply_updates(spark, source_dir):
    """Stored P&L (first row per label) updated by the last row per label, as a new snapshot."""
    r = RawLoads(spark, source_dir)
    run = new_run_dir(spark, "apply-updates")
    now = F.current_timestamp()
    stored = r.pl.withColumn("created_at", now).withColumn("updated_at", now)
    stored.write.mode("overwrite").parquet(f"{run}/profitandloss")
    stored = spark.read.parquet(f"{run}/profitandloss")
    changes = L.stage_profitloss(r.sheet("pl_sheet"), r.company_dim, enforce=False, pick="last").unchecked
    updated = K.apply_updates(stored, changes, PROFITANDLOSS, ["company_id", "year"])
    updated.write.mode("overwrite").parquet(f"{run}/profitandloss_v2")
    out = spark.read.parquet(f"{run}/profitandloss_v2")
    return out.select(*PROFITANDLOSS.names, "changed")


def rekey_cascade(spark, source_dir):
    """Every company gets the rank of its ticker as new id; P&L rows follow their company."""
    r = RawLoads(spark, source_dir)
    mapping = number_in_order(r.companies.select(F.col("company_id").alias("old_id"), "ticker"),
                              ["ticker"], out="new_id")
    return K.rekey(r.pl, mapping, "company_id").select("company_id", "year", "sales")


def _full_load(spark, source_dir) -> str:
    target = new_run_dir(spark, "full-load")
    P.run_full_load(spark, source_dir, target)
    return target


def delete_cascade(spark, source_dir, sector_name: str = "Banking"):
    """Delete companies with no market cap and their rows in eight tables; then a sector if unused.

    The new snapshots lie beside ``_refused``, which lists the sector if it is still in use.
    """
    target = _full_load(spark, source_dir)
    tables = P.curated_tables(spark, target)
    companies = tables["companies"]
    doomed = companies.where(F.col("market_cap").isNull()).select("company_id")
    children = {t: tables[t] for t in CHILD_TABLES}
    kept_companies, kept_children = K.delete_cascade(companies, children, doomed)
    doomed_sector = tables["sectors"].where(F.col("sector_name") == sector_name).select("sector_id")
    kept_sectors, refused = K.delete_restricted(tables["sectors"], doomed_sector, kept_companies, "sector_id")
    snapshot = new_run_dir(spark, "after-delete")
    refused.write.mode("overwrite").parquet(f"{snapshot}/_refused")
    new = {"companies": kept_companies, "sectors": kept_sectors, **kept_children}
    counts = []
    for name, df in new.items():
        df.write.mode("overwrite").parquet(f"{snapshot}/{name}")
        before = tables[name].count()
        after = spark.read.parquet(f"{snapshot}/{name}").count()
        counts.append((name, before - after))
    return spark.createDataFrame(counts, "table_name string, rows_deleted bigint")


# ---------------------------------------------------------------------------
# Loads
# ---------------------------------------------------------------------------


def _load_through(spark, source_dir, table_name: str) -> tuple[str, dict]:
    target = new_run_dir(spark, f"load-{table_name}")
    row = None
    for name, _ in P.LOAD_ORDER:
        if name in ("sectors", "companies") or name == table_name:
            row = P.load_one(spark, name, P.stored_sheet(spark, name, source_dir), target)
        if name == table_name:
            break
    return target, row


def _loaded(spark, source_dir, table_name):
    target, _ = _load_through(spark, source_dir, table_name)
    return read_table(spark, target, table_name).select(*TABLES[table_name].names)


def load_sectors(spark, source_dir):
    return _loaded(spark, source_dir, "sectors")


def load_companies(spark, source_dir):
    return _loaded(spark, source_dir, "companies")


def load_profitloss(spark, source_dir):
    return _loaded(spark, source_dir, "profitandloss")


def load_balancesheet(spark, source_dir):
    return _loaded(spark, source_dir, "balancesheet")


def load_cashflow(spark, source_dir):
    return _loaded(spark, source_dir, "cashflow")


def load_stock_prices(spark, source_dir):
    return _loaded(spark, source_dir, "stock_prices")


def load_analysis(spark, source_dir):
    return _loaded(spark, source_dir, "analysis")


def load_financial_ratios(spark, source_dir):
    return _loaded(spark, source_dir, "financial_ratios")


def load_documents(spark, source_dir):
    return _loaded(spark, source_dir, "documents")


def load_prosandcons(spark, source_dir):
    return _loaded(spark, source_dir, "prosandcons")


def load_flat_table(spark, source_dir, sheet: str = "ratio_sheet", table: str = "financial_ratios",
                    header_map: dict[str, str] | None = None):
    """Generic flat load with no rule enforced: every row with a known company is kept; a failed load gives no rows."""
    r = RawLoads(spark, source_dir)
    target = new_run_dir(spark, f"load-{table}")
    audit = P.load_flat_sheet(spark, r.sheet(sheet), table, r.company_dim, target, sheet, header_map)
    if audit["status"] == "FAILED":
        return spark.createDataFrame([], ", ".join(f"{c} {kind}" for c, kind in TABLES[table].columns))
    return read_table(spark, target, table).select(*TABLES[table].names)


def load_audit(spark, source_dir):
    """The load-audit row of the price load."""
    _, row = _load_through(spark, source_dir, "stock_prices")
    df = P.audit_frame(spark, [row])
    return df.select("table_name", "rows_attempted", "rows_inserted", "rows_updated", "rows_failed", "status",
                     "error_message", "load_timestamp")


def run_full_load(spark, source_dir):
    target = new_run_dir(spark, "full-load")
    audit = P.run_full_load(spark, source_dir, target)
    return audit.select("table_name", "rows_attempted", "rows_inserted", "rows_updated", "rows_failed", "status")


def write_audit_csv(spark, source_dir):
    target = _full_load(spark, source_dir)
    back = sinks.read_audit_csv(spark, f"{target}/load_audit_csv")
    return back.select("table_name", "rows_attempted", "rows_inserted", "rows_updated", "rows_failed", "status")


def audit_summary(spark, source_dir):
    target = _full_load(spark, source_dir)
    from . import reports

    return reports.audit_summary(sinks.read_audit_csv(spark, f"{target}/load_audit_csv"))


def write_table(spark, source_dir):
    """Write the companies twice in append mode and twice in replace mode, and read both back."""
    r = RawLoads(spark, source_dir)
    now = F.current_timestamp()
    df = r.companies.withColumn("created_at", now).withColumn("updated_at", now)
    run = new_run_dir(spark, "write-table")
    rows = []
    for mode, label in (("append", "append"), ("overwrite", "replace")):
        path = f"{run}/{label}"
        sinks.write_table(df, path, mode)
        inserted, failed = sinks.write_table(df, path, mode)
        stored = spark.read.parquet(path).count()
        rows.append((label, inserted, failed, stored))
    return spark.createDataFrame(rows, "mode string, rows_inserted bigint, rows_failed bigint, rows_stored bigint")


def sql_over_tables(spark, source_dir, sql: str | None = None):
    """Caller SQL over the curated tables; by default yearly sales totals per ticker."""
    r = RawLoads(spark, source_dir)
    sql = sql or (
        "SELECT c.ticker, p.year, p.sales, p.net_profit FROM profitandloss p "
        "JOIN companies c ON c.company_id = p.company_id WHERE p.sales IS NOT NULL"
    )
    return sinks.sql_over_tables(spark, {"companies": r.companies, "profitandloss": r.pl}, sql)


def write_failures_csv(spark, source_dir):
    """Write DQ-06 failures in overwrite mode, then again in append mode, and read the CSV back."""
    failures = dq06_positive_sales(spark, source_dir)
    path = f"{new_run_dir(spark, 'failures')}/validation_failures"
    sinks.write_failures_csv(failures, path, append=False)
    sinks.write_failures_csv(failures, path, append=True)
    return sinks.read_failures_csv(spark, path).drop("checked_at")


def merge_price_batch(spark, source_dir):
    """Upsert the late-correction files into prices loaded from the regular files."""
    from . import maintenance

    return maintenance.merge_late_prices(spark, source_dir)


# ---------------------------------------------------------------------------
# Data quality
# ---------------------------------------------------------------------------


def dq01_pk_unique(spark, source_dir):
    return Q.pk_unique(RawLoads(spark, source_dir).unchecked("documents"), "documents", "url")


def dq02_company_year_unique(spark, source_dir):
    return Q.company_year_unique(RawLoads(spark, source_dir).unchecked("financial_ratios"), "financial_ratios")


def dq03_foreign_key(spark, source_dir):
    r = RawLoads(spark, source_dir)
    child = C.clean_ticker(r.sheet("price_feed").select("ticker"), "ticker")
    return Q.foreign_key(child, "ticker", r.company_dim, "ticker", "stock_prices", "companies")


def _row_rule(df, rule):
    return Q.row_failures(df, [rule])


def dq04_balance_sheet(spark, source_dir):
    return _row_rule(RawLoads(spark, source_dir).bs, Q.balance_sheet_rule())


def dq05_operating_margin(spark, source_dir):
    return _row_rule(RawLoads(spark, source_dir).unchecked("profitandloss"), Q.operating_margin_rule())


def dq06_positive_sales(spark, source_dir):
    return _row_rule(RawLoads(spark, source_dir).unchecked("profitandloss"), Q.positive_sales_rule())


def dq07_net_cash(spark, source_dir):
    return _row_rule(RawLoads(spark, source_dir).cf, Q.net_cash_rule())


def dq08_tax_rate(spark, source_dir):
    return _row_rule(RawLoads(spark, source_dir).unchecked("profitandloss"), Q.tax_rate_rule())


def dq09_dividend(spark, source_dir):
    return _row_rule(RawLoads(spark, source_dir).unchecked("profitandloss"), Q.dividend_rule())


def _numbered_documents(r: RawLoads) -> DataFrame:
    return number_in_order(r.unchecked("documents"), SOURCE_ORDER, out="id")


def dq10_url(spark, source_dir):
    return _row_rule(_numbered_documents(RawLoads(spark, source_dir)), Q.url_rule())


def dq11_eps_sign(spark, source_dir):
    return _row_rule(RawLoads(spark, source_dir).unchecked("profitandloss"), Q.eps_sign_rule())


def dq12_year_coverage(spark, source_dir):
    return Q.year_coverage(RawLoads(spark, source_dir).ratios, "financial_ratios", 3)


def dq13_ohlc(spark, source_dir):
    return _row_rule(RawLoads(spark, source_dir).unchecked("stock_prices"), Q.ohlc_rule())


def dq14_nulls(spark, source_dir):
    r = RawLoads(spark, source_dir)
    tables = {t: r.unchecked(t) for t in ("companies", "stock_prices", "profitandloss", "balancesheet")}
    return Q.null_values(tables)


def dq15_duplicates(spark, source_dir):
    df = C.clean_ticker(_sheet(spark, source_dir, "company_master").select("ticker"), "ticker")
    return Q.duplicates(df, "companies", ["ticker"])


def dq16_completeness(spark, source_dir):
    r = RawLoads(spark, source_dir)
    return Q.completeness({t: r.accepted(t) for t in MIN_ROWS}, MIN_ROWS)


def dq_run_all(spark, source_dir):
    from . import validation

    run = new_run_dir(spark, "validate")
    result = validation.run_all(RawLoads(spark, source_dir), f"{run}/validation_failures")
    return result.failures


def dq_summary(spark, source_dir):
    from . import validation

    run = new_run_dir(spark, "validate")
    result = validation.run_all(RawLoads(spark, source_dir), f"{run}/validation_failures")
    return result.summary


