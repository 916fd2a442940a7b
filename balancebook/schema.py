"""Curated table definitions: columns, types, keys and CHECK rules, kept as data.

The curated model is ``sectors`` 1→N ``companies`` 1→N eight child tables.
Every child carries a surrogate ``id`` and a ``company_id``; every table
carries ``created_at`` and ``updated_at``.  Rules are SQL boolean expressions:
a rule rejects a row only when it evaluates to FALSE, so a NULL operand passes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

SOURCE_ORDER = ["source_file", "row_num"]
YEAR_RANGE = "year BETWEEN 2000 AND 2100"

# Document types and pro/con types accepted by the curated tables.
DOC_TYPES = ["ANNUAL_REPORT", "CONCALL", "INVESTOR_PRES", "BSE_FILING", "NSE_FILING", "OTHER"]
PROCON_TYPES = ["PRO", "CON"]
# Analyst ratings; the check is opt-in because free text is accepted by default.
ANALYST_RATINGS = ["BUY", "HOLD", "SELL", "STRONG BUY", "STRONG SELL"]

_TYPES = {
    "long": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


@dataclass(frozen=True)
class Table:
    name: str
    columns: list[tuple[str, str]]
    key: list[str] = field(default_factory=list)
    rules: list[tuple[str, str]] = field(default_factory=list)
    unique: list[list[str]] = field(default_factory=list)
    parent: str | None = "companies"
    annual: bool = False

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def measures(self) -> list[str]:
        skip = {"id", "company_id", "year", "sector_id"}
        return [c for c, t in self.columns if c not in skip and t == "double"]

    def spark_schema(self, stored: bool = False) -> T.StructType:
        cols = list(self.columns)
        if stored:
            surrogate = [("id", "long")] if self.name not in ("sectors", "companies") else []
            cols = surrogate + cols + [("created_at", "timestamp"), ("updated_at", "timestamp")]
        return T.StructType([T.StructField(c, _TYPES[t], True) for c, t in cols])

    def ddl(self) -> str:
        return ", ".join(f"{c} {_TYPES[t].simpleString()}" for c, t in self.columns)


def _nonneg(*cols: str) -> list[tuple[str, str]]:
    return [(f"{c}_nonnegative", f"{c} >= 0") for c in cols]


def _positive(*cols: str) -> list[tuple[str, str]]:
    return [(f"{c}_positive", f"{c} > 0") for c in cols]


SECTORS = Table(
    "sectors",
    [("sector_id", "long"), ("sector_name", "string")],
    key=["sector_id"],
    rules=[("sector_name_not_null", "sector_name IS NOT NULL")],
    unique=[["sector_name"]],
    parent=None,
)

COMPANIES = Table(
    "companies",
    [
        ("company_id", "long"), ("ticker", "string"), ("company_name", "string"),
        ("sector_id", "long"), ("isin", "string"), ("bse_code", "string"),
        ("nse_code", "string"), ("market_cap", "double"), ("website", "string"),
        ("listing_date", "date"),
    ],
    key=["ticker"],
    rules=[("sector_id_not_null", "sector_id IS NOT NULL")] + _nonneg("market_cap"),
    unique=[["isin"], ["bse_code"], ["nse_code"]],
    parent="sectors",
)

PROFITANDLOSS = Table(
    "profitandloss",
    [
        ("company_id", "long"), ("year", "int"), ("sales", "double"), ("expenses", "double"),
        ("operating_profit", "double"), ("opm_percent", "double"), ("other_income", "double"),
        ("interest", "double"), ("depreciation", "double"), ("profit_before_tax", "double"),
        ("tax_percent", "double"), ("net_profit", "double"), ("eps", "double"),
        ("dividend_payout", "double"),
    ],
    key=["company_id", "year"],
    rules=[("year_range", YEAR_RANGE)]
    + _nonneg("sales", "interest", "depreciation", "dividend_payout")
    + [
        ("opm_percent_range", "opm_percent BETWEEN -100 AND 100"),
        ("tax_percent_range", "tax_percent BETWEEN -10 AND 100"),
    ],
    annual=True,
)

BALANCESHEET = Table(
    "balancesheet",
    [
        ("company_id", "long"), ("year", "int"), ("equity_capital", "double"), ("reserves", "double"),
        ("borrowings", "double"), ("other_liabilities", "double"), ("total_liabilities", "double"),
        ("fixed_assets", "double"), ("cwip", "double"), ("investments", "double"),
        ("other_assets", "double"), ("total_assets", "double"),
    ],
    key=["company_id", "year"],
    rules=[("year_range", YEAR_RANGE)]
    + _nonneg("equity_capital", "borrowings", "total_liabilities", "fixed_assets", "cwip",
              "investments", "total_assets"),
    annual=True,
)

CASHFLOW = Table(
    "cashflow",
    [
        ("company_id", "long"), ("year", "int"), ("cash_from_operating", "double"),
        ("cash_from_investing", "double"), ("cash_from_financing", "double"),
        ("net_cash_flow", "double"),
    ],
    key=["company_id", "year"],
    rules=[("year_range", YEAR_RANGE)],
    annual=True,
)

ANALYSIS = Table(
    "analysis",
    [
        ("company_id", "long"), ("year", "int"), ("roe", "double"), ("roce", "double"),
        ("debt_to_equity", "double"), ("current_ratio", "double"), ("quick_ratio", "double"),
        ("interest_cover", "double"), ("asset_turnover", "double"), ("analyst_rating", "string"),
        ("price_target", "double"),
    ],
    key=["company_id", "year"],
    rules=[("year_not_null", "year IS NOT NULL"), ("year_range", YEAR_RANGE)]
    + _nonneg("debt_to_equity", "current_ratio", "quick_ratio", "asset_turnover", "price_target"),
    unique=[["company_id", "year"]],
    annual=True,
)

FINANCIAL_RATIOS = Table(
    "financial_ratios",
    [
        ("company_id", "long"), ("year", "int"), ("pe_ratio", "double"), ("pb_ratio", "double"),
        ("ev_ebitda", "double"), ("price_to_sales", "double"), ("dividend_yield", "double"),
        ("earnings_yield", "double"), ("peg_ratio", "double"), ("book_value_per_share", "double"),
    ],
    key=["company_id", "year"],
    rules=[("year_not_null", "year IS NOT NULL"), ("year_range", YEAR_RANGE)]
    + _positive("pe_ratio", "pb_ratio", "price_to_sales")
    + _nonneg("dividend_yield", "book_value_per_share"),
    unique=[["company_id", "year"]],
    annual=True,
)

DOCUMENTS = Table(
    "documents",
    [
        ("company_id", "long"), ("doc_type", "string"), ("year", "int"), ("title", "string"),
        ("url", "string"), ("file_size_kb", "long"),
    ],
    key=["url"],
    rules=[
        ("doc_type_allowed", "doc_type IN (" + ", ".join(f"'{t}'" for t in DOC_TYPES) + ")"),
        ("doc_type_not_null", "doc_type IS NOT NULL"),
        ("title_not_null", "title IS NOT NULL"),
        ("url_not_null", "url IS NOT NULL"),
        ("year_range", YEAR_RANGE),
    ]
    + _nonneg("file_size_kb"),
    unique=[["url"]],
)

PROSANDCONS = Table(
    "prosandcons",
    [
        ("company_id", "long"), ("type", "string"), ("description", "string"), ("year", "int"),
        ("source", "string"),
    ],
    rules=[
        ("type_allowed", "type IN (" + ", ".join(f"'{t}'" for t in PROCON_TYPES) + ")"),
        ("type_not_null", "type IS NOT NULL"),
        ("description_not_null", "description IS NOT NULL"),
        ("year_range", YEAR_RANGE),
    ],
)

STOCK_PRICES = Table(
    "stock_prices",
    [
        ("company_id", "long"), ("price_date", "date"), ("open_price", "double"),
        ("high_price", "double"), ("low_price", "double"), ("close_price", "double"),
        ("volume", "long"), ("adjusted_close", "double"),
    ],
    key=["company_id", "price_date"],
    rules=[
        ("open_positive", "open_price > 0"),
        ("high_positive", "high_price > 0"),
        ("low_positive", "low_price > 0"),
        ("close_positive", "close_price > 0"),
        ("adj_close_positive", "adjusted_close > 0"),
        ("volume_nonnegative", "volume >= 0"),
        ("high_ge_low", "high_price >= low_price"),
        ("high_ge_open", "high_price >= open_price"),
        ("high_ge_close", "high_price >= close_price"),
        ("open_ge_low", "open_price >= low_price"),
        ("close_ge_low", "close_price >= low_price"),
    ],
)

LOAD_AUDIT = Table(
    "load_audit",
    [
        ("table_name", "string"), ("source_file", "string"), ("rows_attempted", "long"),
        ("rows_inserted", "long"), ("rows_updated", "long"), ("rows_failed", "long"),
        ("load_timestamp", "timestamp"), ("status", "string"), ("error_message", "string"),
    ],
    parent=None,
)

TABLES = {
    t.name: t
    for t in [SECTORS, COMPANIES, PROFITANDLOSS, BALANCESHEET, CASHFLOW, STOCK_PRICES,
              ANALYSIS, FINANCIAL_RATIOS, DOCUMENTS, PROSANDCONS]
}
CHILD_TABLES = ["profitandloss", "balancesheet", "cashflow", "analysis", "documents",
                "prosandcons", "stock_prices", "financial_ratios"]

# Statement line labels, matched exactly and case-sensitively, to curated columns.
PL_LABELS = {
    "Sales": "sales", "Revenue": "sales", "Expenses": "expenses",
    "Operating Profit": "operating_profit", "OPM %": "opm_percent",
    "Other Income": "other_income", "Interest": "interest", "Depreciation": "depreciation",
    "Profit before tax": "profit_before_tax", "Tax %": "tax_percent",
    "Net Profit": "net_profit", "EPS in Rs": "eps", "Dividend Payout %": "dividend_payout",
}
PL_PERCENT_COLUMNS = ["opm_percent", "tax_percent", "dividend_payout"]
BS_LABELS = {
    "Equity Capital": "equity_capital", "Reserves": "reserves", "Borrowings": "borrowings",
    "Other Liabilities": "other_liabilities", "Total Liabilities": "total_liabilities",
    "Fixed Assets": "fixed_assets", "CWIP": "cwip", "Investments": "investments",
    "Other Assets": "other_assets", "Total Assets": "total_assets",
}
CF_LABELS = {
    "Cash from Operating Activity": "cash_from_operating",
    "Cash from Investing Activity": "cash_from_investing",
    "Cash from Financing Activity": "cash_from_financing",
    "Net Cash Flow": "net_cash_flow",
}
# Price-feed headers (display names and the feed's own names) to curated columns.
PRICE_HEADERS = {
    "Ticker": "ticker", "Date": "price_date", "Open": "open_price", "High": "high_price",
    "Low": "low_price", "Close": "close_price", "Volume": "volume", "Adj Close": "adjusted_close",
    "ticker": "ticker", "trade_date": "price_date", "open": "open_price", "high": "high_price",
    "low": "low_price", "close": "close_price", "volume": "volume", "adj_close": "adjusted_close",
}
# Company-sheet display headers; the column names themselves are accepted too.
COMPANY_HEADERS = {
    "Ticker": "ticker", "Company Name": "company_name", "Sector": "sector", "ISIN": "isin",
    "BSE Code": "bse_code", "NSE Code": "nse_code", "Market Cap": "market_cap",
    "Website": "website", "Listing Date": "listing_date", "sector_name": "sector",
}

# Row-count minimums checked by the completeness rule.
MIN_ROWS = {"companies": 50, "profitandloss": 250, "balancesheet": 250, "cashflow": 250,
            "stock_prices": 1000, "financial_ratios": 100}
