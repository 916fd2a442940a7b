"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each query runs over the raw sheets registered as views under their names and
returns what the job of the same name returns; the tests compare the two.
Jobs built on the full load pipeline have no entry here: their reference is
the brute-force implementation used by the tests.
"""

from __future__ import annotations

from ..functions.cleaning import WHITESPACE
from ..schema import PL_LABELS

_WS = WHITESPACE.replace("'", "''")
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_YEARS = [f"fy{y:02d}" for y in range(15, 25)]


def _missing(col: str) -> str:
    return f"nullif(trim({col}, '{_WS}'), '')"


def _ticker(col: str) -> str:
    upper = f"upper({_missing(col)})"
    no_suffix = rf"regexp_replace({upper}, '\.(NS|BO|NSE|BSE|MCX)$', '')"
    kept = f"regexp_replace({no_suffix}, '[^A-Z0-9&-]', '', 'g')"
    return f"substr(nullif({kept}, ''), 1, 20)"


def _double(col: str) -> str:
    s = _missing(col)
    d = f"TRY_CAST({s} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({s}, '{_NUMBER}') AND isfinite({d}) THEN {d} END"


def _long(col: str) -> str:
    s = _missing(col)
    d = f"TRY_CAST({s} AS DOUBLE)"
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) "
            f"WHEN regexp_full_match({s}, '{_NUMBER}') AND isfinite({d}) AND {d} = floor({d}) "
            f"AND abs({d}) < 9.2e18 THEN CAST({d} AS BIGINT) END")


# Header label → P&L column, exactly and case-sensitively.
HEADER_TARGETS_SQL = (
    "SELECT source_file, row_num, line_item, CASE line_item "
    + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in PL_LABELS.items())
    + " END AS target FROM pl_sheet"
)

# One row per P&L sheet row and fiscal-year column, empty cells kept.
YEAR_CELLS_SQL = (
    "SELECT source_file, row_num, ticker, line_item, CAST(2000 + CAST(substr(year_col, 3) AS INTEGER) AS INTEGER) "
    "AS year, value FROM (SELECT source_file, row_num, ticker, line_item, " + ", ".join(_YEARS)
    + " FROM pl_sheet) UNPIVOT INCLUDE NULLS (value FOR year_col IN (" + ", ".join(_YEARS) + "))"
)

_COMPANY_TEXT = ["ticker", "company_name", "sector", "isin", "bse_code", "nse_code", "market_cap", "website",
                 "listing_date"]

# Company-sheet cells with missing values as NULL and outer whitespace removed.
MISSING_CELLS_SQL = (
    "SELECT source_file, row_num, " + ", ".join(f"{_missing(c)} AS {c}" for c in _COMPANY_TEXT)
    + " FROM company_master"
)

# Canonical tickers of the company sheet.
CANONICAL_TICKERS_SQL = f"SELECT source_file, row_num, ticker AS raw, {_ticker('ticker')} AS ticker FROM company_master"

# The earliest company-sheet row per canonical ticker (NULL is one key).
FIRST_ROW_PER_TICKER_SQL = (
    f"SELECT source_file, row_num, ticker FROM (SELECT source_file, row_num, {_ticker('ticker')} AS ticker, "
    "row_number() OVER (PARTITION BY " + _ticker("ticker") + " ORDER BY source_file, row_num) AS rn "
    "FROM company_master) WHERE rn = 1"
)

# Feed dates: yyyy-MM-dd with an optional time of day, real calendar days only.
FEED_DATES_SQL = (
    f"SELECT source_file, row_num, trade_date AS raw, CASE "
    f"WHEN regexp_full_match({_missing('trade_date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    f"THEN CAST(try_strptime({_missing('trade_date')}, '%Y-%m-%d') AS DATE) "
    f"WHEN regexp_full_match({_missing('trade_date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    f"THEN CAST(try_strptime({_missing('trade_date')}, '%Y-%m-%d %H:%M:%S') AS DATE) END AS price_date "
    "FROM price_feed"
)

# Feed prices as doubles and volume as a whole-number long.
FEED_NUMBERS_SQL = (
    "SELECT source_file, row_num, " + ", ".join(f"{_double(c)} AS {c}" for c in ("open", "high", "low", "close",
                                                                                 "adj_close"))
    + f", {_long('volume')} AS volume FROM price_feed"
)

_PERCENT_VALUE = (
    "CASE WHEN upper(p) IN ('N/A', 'NA', 'NIL', '-', '--', 'NM') THEN NULL "
    f"WHEN regexp_full_match(p, '{_NUMBER}') AND isfinite(TRY_CAST(p AS DOUBLE)) THEN TRY_CAST(p AS DOUBLE) END"
)

# Percent cells of the three P&L percentage lines, one row per line and value column.
PERCENT_CELLS_SQL = (
    f"SELECT source_file, row_num, column_name, raw, {_PERCENT_VALUE} AS value FROM ("
    f"SELECT *, trim(replace(replace({_missing('raw')}, ',', ''), '%', ''), '{_WS}') AS p FROM ("
    "SELECT * FROM (SELECT source_file, row_num, " + ", ".join(_YEARS) + ", ttm FROM pl_sheet "
    "WHERE line_item IN ('OPM %', 'Tax %', 'Dividend Payout %')) UNPIVOT INCLUDE NULLS (raw FOR column_name IN ("
    + ", ".join(_YEARS) + ", ttm))))"
)

# The ratio sheet fitted to the financial_ratios columns, text kept, absent columns NULL.
RATIO_SHEET_PROJECTED_SQL = (
    "SELECT CAST(NULL AS BIGINT) AS id, CAST(NULL AS BIGINT) AS company_id, year, pe_ratio, pb_ratio, ev_ebitda, "
    "price_to_sales, dividend_yield, earnings_yield, peg_ratio, book_value_per_share, "
    "CAST(NULL AS TIMESTAMP) AS created_at, CAST(NULL AS TIMESTAMP) AS updated_at FROM ratio_sheet"
)
