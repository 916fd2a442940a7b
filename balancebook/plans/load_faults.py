"""What the loads left out: companies without a place in the tables, and cells that nothing could be read from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import NULL_TOKENS, apply_cleaners, missing_to_null, strip, ticker_expr
from ..operators.joins import broadcast_if_small
from ..operators.reshape import map_labels, year_columns
from ..schema import (ANALYSIS, BS_LABELS, CF_LABELS, DOCUMENTS, FINANCIAL_RATIOS, PL_LABELS, PL_PERCENT_COLUMNS, PRICE_HEADERS, PROSANDCONS,
                      SOURCE_ORDER, STOCK_PRICES)
from .loads import COMPANY_CLEANING, VIOLATIONS, Staged

STATEMENTS = {"pl_sheet": PL_LABELS, "bs_sheet": BS_LABELS, "cf_sheet": CF_LABELS}
FLAT_SHEETS = {"analysis_sheet": ANALYSIS, "ratio_sheet": FINANCIAL_RATIOS, "filing_index": DOCUMENTS, "pros_cons": PROSANDCONS}
#: Every sheet that names companies.
SHEETS = ["company_master", "price_feed", *STATEMENTS, *FLAT_SHEETS]


def missing_companies(sheets: dict[str, DataFrame], companies: DataFrame, staged: Staged) -> DataFrame:
    """Tickers that a sheet names and ``companies`` lacks, with the reason and the number of rows lost with each.

    ``staged`` is the load of the company sheet.  Rows of loaded companies go before anything is shuffled.
    """
    loaded = broadcast_if_small(companies.select("ticker"))
    kind = lambda name: "statement_rows" if name in STATEMENTS else "price_rows" if name == "price_feed" else "other_rows"
    rows = [sheet.select(ticker_expr("ticker").alias("ticker"), F.lit(name).alias("sheet"), F.lit(kind(name)).alias("kind"), *SOURCE_ORDER)
            for name, sheet in sheets.items()]
    lost = reduce(DataFrame.unionByName, rows).where("ticker is not null").join(loaded, "ticker", "left_anti").distinct()
    counted = lambda name: F.count_if((F.col("kind") == name) & (F.col("sheet") != "company_master")).alias(name)
    found = lost.groupBy("ticker").agg(
        F.max(F.col("sheet") == "company_master").alias("listed"), *[counted(k) for k in ("statement_rows", "price_rows", "other_rows")])
    named = staged.rows.where(F.size(VIOLATIONS) > 0).select("ticker", "sector_id", "market_cap", F.lit(True).alias("named"))
    reason = (F.when(~F.col("listed"), "not_listed").when(F.col("named").isNull(), "no_name").when(F.col("sector_id").isNull(), "no_sector")
              .when(F.col("market_cap") < 0, "negative_market_cap").otherwise("code_taken"))
    return found.join(broadcast_if_small(named), "ticker", "left").select(
        "ticker", reason.alias("reason"), "statement_rows", "price_rows", "other_rows")


def _cell_kinds(name: str, sheet: DataFrame) -> dict[str, tuple]:
    """How the loads read a sheet's numbers, dates and addresses: column to cleaner and its options."""
    if name == "company_master":
        return {c: (COMPANY_CLEANING[c][0], *COMPANY_CLEANING[c][2:]) for c in ("market_cap", "website", "listing_date")}
    types = dict((FLAT_SHEETS.get(name) or STOCK_PRICES).columns)
    target = PRICE_HEADERS if name == "price_feed" else {}
    return {c: (types[target.get(c, c)],) for c in sheet.columns if types.get(target.get(c, c)) in ("double", "long", "int", "date")}


def unreadable_cells(sheets: dict[str, DataFrame]) -> DataFrame:
    """Cells that should hold a number, date or web address but give none, though they are not empty or marked as missing.

    Cells are read by the loads' own cleaners, whatever company their row belongs to.
    """
    found = []
    for name, sheet in sheets.items():
        if name in STATEMENTS:
            sheet = sheet.withColumn("target", map_labels(F.col("line_item"), STATEMENTS[name])).where("target is not null")
            percent = F.col("target").isin(PL_PERCENT_COLUMNS if name == "pl_sheet" else [])
            groups = [(sheet.where(test), list(year_columns(sheet)), (kind,)) for test, kind in ((percent, "percentage"), (~percent, "currency"))]
        else:
            kinds = _cell_kinds(name, sheet)
            groups = [(sheet, [c for c in kinds if kinds[c] == kind], kind) for kind in {str(k): k for k in kinds.values()}.values()]
        for rows, columns, (kind, *options) in groups:
            cells = rows.select(*SOURCE_ORDER, *[F.col(c).cast("string") for c in columns]).unpivot(SOURCE_ORDER, columns, "column_name", "raw")
            filled = missing_to_null("raw").isNotNull() & ~F.upper(strip("raw")).isin(NULL_TOKENS)
            read = apply_cleaners(cells.where(filled), {"value": (kind, "raw", *options)})
            # Exploding a NULL keeps this test behind the cleaners: as a filter on their result it would run them twice.
            kept = F.explode_outer(F.when(F.col("value").isNull(), F.array("raw")))
            found.append(read.select(F.lit(name).alias("table_name"), *SOURCE_ORDER, "column_name", kept.alias("raw")).where("raw is not null"))
    return reduce(DataFrame.unionByName, found).distinct()
