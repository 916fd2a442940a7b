"""Load jobs: raw sheets to curated tables.

Every load is split into a pure *staging* transform (clean, reshape, resolve
companies, apply first-wins) that tags each candidate row with the rules it
breaks, and a shared *gate / write / audit* step.  Staging is lazy and used
directly by the analytics and data-quality jobs; the write path materialises
the staged rows once, then derives the curated table, the quarantine and the
audit counts from that single materialisation.

Row accounting.  ``dropped`` rows never reach the target grain (no company, no
date or close, no ticker or name); ``quarantined`` rows break a table rule;
rows removed by first-wins are uncounted, so attempted − inserted − failed is
their number.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import apply_cleaners, clean_currency, clean_percentage, clean_text, clean_ticker
from ..operators.ordering import accept_unique_in_order, first_per_key, number_in_order, source_of_position, with_position
from ..operators.reshape import map_labels, rename_columns, resolve_company_id, unpivot_years, year_columns
from ..session import checkpoint_df
from ..schema import (
    ANALYSIS, BALANCESHEET, BS_LABELS, CASHFLOW, CF_LABELS, COMPANIES, COMPANY_HEADERS, DOCUMENTS,
    FINANCIAL_RATIOS, PL_LABELS, PL_PERCENT_COLUMNS, PRICE_HEADERS, PROFITANDLOSS, PROSANDCONS,
    SECTORS, SOURCE_ORDER, STOCK_PRICES, Table,
)

VIOLATIONS = "violations"


@dataclass
class Staged:
    """Candidate rows of one table load.

    ``rows`` holds the table's columns, the source-order columns where they
    exist, and ``violations`` (empty when the row is accepted).  ``dropped``
    holds rows removed before the target grain, with a ``drop_reason``.
    ``attempted`` counts the rows the load considered (before first-wins).
    """

    table: Table
    rows: DataFrame
    dropped: DataFrame
    attempted: DataFrame
    id_order: list[str]
    extra: dict = field(default_factory=dict)

    @property
    def accepted(self) -> DataFrame:
        return self.rows.where(F.size(VIOLATIONS) == 0).select(*self.table.names)

    @property
    def quarantined(self) -> DataFrame:
        return self.rows.where(F.size(VIOLATIONS) > 0)

    def written(self) -> Staged:
        """The same staged load with its rows written once, for several uses."""
        return replace(self, rows=checkpoint_df(self.rows))

    @property
    def unchecked(self) -> DataFrame:
        """Staged rows with no rule enforced."""
        return self.rows.select(*self.table.names)


def check_violations(rules: list[tuple[str, str]]) -> Column:
    """Names of the rules a row breaks, in rule order; a NULL outcome passes."""
    if not rules:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(~F.expr(pred), F.lit(name)) for name, pred in rules]))


def gate(df: DataFrame, table: Table, order: list[str], enforce: bool = True) -> DataFrame:
    """Tag rows with the CHECK rules they break, then apply unique rules in source order."""
    if not enforce:
        return df.withColumn(VIOLATIONS, F.array().cast("array<string>"))
    tagged = df.withColumn("_checks", check_violations(table.rules))
    if not table.unique:
        return tagged.withColumnRenamed("_checks", VIOLATIONS)
    uniq = accept_unique_in_order(tagged, table.unique, order, F.size("_checks") == 0, "_uniq")
    return uniq.withColumn(VIOLATIONS, F.concat("_checks", "_uniq")).drop("_checks", "_uniq")


def _stage_table(df: DataFrame, materialize: bool) -> DataFrame:
    """Materialise typed staging rows once, as a table in the shared checkpoint folder.

    Gates, first-wins and filters then read plain columns.  Left lazy, a filter
    on a cleaned column would be pushed below the cleaning projections with
    the whole regex chain inlined into it, evaluating the chain twice.
    """
    return checkpoint_df(df) if materialize else df


def _no_drops(df: DataFrame) -> DataFrame:
    return df.limit(0).withColumn("drop_reason", F.lit(None).cast("string"))


# ---------------------------------------------------------------------------
# Dimensions
# ---------------------------------------------------------------------------


def stage_sectors(sector_list: DataFrame, enforce: bool = True) -> Staged:
    """Sector master: names cleaned as text; NULL or repeated names (a smaller id wins) rejected."""
    rows = clean_text(sector_list.select(F.col("sector_id").cast("long"), "sector_name"), "sector_name")
    rows = gate(rows, SECTORS, ["sector_id"], enforce)
    return Staged(SECTORS, rows, _no_drops(rows), sector_list.select(F.lit(1).alias("x")), ["sector_id"])


def sectors(sector_list: DataFrame) -> DataFrame:
    return stage_sectors(sector_list).accepted


COMPANY_CLEANING = {
    "ticker": ("ticker", "ticker"),
    "company_name": ("company_name", "company_name"),
    "sector": ("text", "sector"),
    "isin": ("text", "isin"),
    "bse_code": ("text", "bse_code"),
    "nse_code": ("text", "nse_code"),
    "market_cap": ("currency", "market_cap", {"scale": 1.0}),
    "website": ("url", "website"),
    "listing_date": ("date", "listing_date"),
}


def stage_companies(company_master: DataFrame, sector_table: DataFrame, enforce: bool = True,
                    materialize: bool = True) -> Staged:
    """Company sheet: clean every field, first row per ticker, resolve the sector by exact name.

    Display headers (``Company Name``) and column names are both accepted.
    ``company_id`` numbers the accepted rows 1, 2, 3, … in source order.
    """
    raw = rename_columns(company_master, COMPANY_HEADERS)
    for c in COMPANY_CLEANING:
        if c not in raw.columns:
            raw = raw.withColumn(c, F.lit(None).cast("string"))
    cleaned = apply_cleaners(raw.select(*SOURCE_ORDER, *COMPANY_CLEANING), COMPANY_CLEANING)
    cleaned = _stage_table(cleaned, materialize)
    complete = F.col("ticker").isNotNull() & F.col("company_name").isNotNull()
    dropped = cleaned.where(~complete).withColumn("drop_reason", F.lit("missing ticker or company_name"))
    firsts = first_per_key(cleaned.where(complete), ["ticker"])
    dim = sector_table.select(F.col("sector_name").alias("sector"), "sector_id")
    from ..operators.joins import join_dimension

    with_sector = join_dimension(firsts, dim, on="sector", how="left")
    staged = gate(with_sector.withColumn("company_id", F.lit(None).cast("long")), COMPANIES, SOURCE_ORDER, enforce)
    return Staged(COMPANIES, staged, dropped, company_master, SOURCE_ORDER)


def companies(company_master: DataFrame, sector_list: DataFrame) -> DataFrame:
    """Accepted companies with ``company_id`` assigned in source order (lazy)."""
    staged = stage_companies(company_master, sectors(sector_list))
    return number_companies(staged)


def number_companies(staged: Staged) -> DataFrame:
    acc = staged.rows.where(F.size(VIOLATIONS) == 0).drop("company_id")
    numbered = number_in_order(acc, SOURCE_ORDER, out="company_id")
    return numbered.select(*COMPANIES.names)


# ---------------------------------------------------------------------------
# Wide statements
# ---------------------------------------------------------------------------


def _labelled_rows(resolved: DataFrame, labels: dict[str, str], measure: str | None) -> DataFrame:
    """Rows of known companies whose label names a measure, with it in ``_target``.

    A sheet without a ``line_item`` column holds one measure, which ``measure`` names.
    """
    if "line_item" in resolved.columns:
        target = map_labels(F.col("line_item"), labels)
    elif measure in labels.values():
        target = F.lit(measure)
    else:
        raise ValueError(f"a sheet without line items needs one of the measures {sorted(set(labels.values()))}, not {measure}")
    if not year_columns(resolved):
        raise ValueError("the sheet has no year column")
    return resolved.where(F.col("company_id").isNotNull()).withColumn("_target", target).where(F.col("_target").isNotNull())


def _with_values(cells: DataFrame, percent_cols: list[str] | None) -> DataFrame:
    """Parse ``_cell`` into ``_v``, as a percentage or as money; in long form two cleaner chains do for all measures."""
    cells = clean_percentage(cells, "_cell", "_pct")
    cells = clean_currency(cells, "_cell", "_money")
    return cells.withColumn("_v", F.when(F.col("_target").isin(percent_cols or []), F.col("_pct")).otherwise(F.col("_money")))


def statement_cells(resolved: DataFrame, labels: dict[str, str], percent_cols: list[str] | None = None,
                    measure: str | None = None) -> DataFrame:
    """Every year cell of known companies: ``company_id``, ``year``, ``_target`` (measure), source order and ``_v``."""
    known = _labelled_rows(resolved, labels, measure)
    return _with_values(unpivot_years(known, ["company_id", "_target", *SOURCE_ORDER], "_cell"), percent_cols)


def chosen_cells(resolved: DataFrame, labels: dict[str, str], measures: list[str], percent_cols: list[str] | None = None,
                 measure: str | None = None, pick: str = "first") -> DataFrame:
    """The year cells of each company's first (or last) row per measure: ``company_id``, ``year``, ``_target`` and ``_v``.

    Rows are chosen whole, before their years are unpivoted and parsed, so one row per task and company is shuffled
    instead of one per cell, and only chosen cells are parsed.
    """
    known = _labelled_rows(resolved, labels, measure)
    years = year_columns(known)
    cells = F.struct(*[F.col(f"`{c}`").cast("string").alias(f"y{i}") for i, c in enumerate(years)])
    place = F.struct(*SOURCE_ORDER)
    pick_fn = F.min_by if pick == "first" else F.max_by
    rows = known.groupBy("company_id").agg(*[pick_fn(cells, F.when(F.col("_target") == m, place)).alias(m) for m in measures])
    by_measure = rows.select("company_id", F.explode(F.array(*[
        F.struct(F.lit(m).alias("target"), F.col(m).alias("cells")) for m in measures])).alias("m"))
    by_year = by_measure.select("company_id", F.col("m.target").alias("_target"), F.explode(F.array(*[
        F.struct(F.lit(year).alias("year"), F.col(f"m.cells.y{i}").alias("cell")) for i, year in enumerate(years.values())])).alias("y"))
    return _with_values(by_year.select("company_id", "_target", "y.year", F.col("y.cell").alias("_cell")), percent_cols)


def stage_statement(
    sheet: DataFrame, company_dim: DataFrame, table: Table, labels: dict[str, str],
    percent_cols: list[str] | None = None, enforce: bool = True, pick: str = "first", measure: str | None = None,
) -> Staged:
    """Wide yearly statement to one typed row per company and fiscal year.

    Rows whose cleaned ticker is not a loaded company are dropped.  Per company,
    year and measure the value is the cell of the first row in source order
    carrying that measure's label (``pick="last"`` takes the last row instead),
    even if the cell is empty.  ``measure`` names what a sheet without
    ``line_item`` holds; the table's other measures are then NULL.
    """
    if "ticker" not in sheet.columns:
        raise ValueError("the sheet has no ticker column")
    resolved = resolve_company_id(sheet, company_dim)
    dropped = resolved.where(F.col("company_id").isNull()).select(
        *SOURCE_ORDER, "ticker", F.lit("unknown company").alias("drop_reason")
    )
    measures = [c for c in table.names if c not in ("company_id", "year")]
    cells = chosen_cells(resolved, labels, measures, percent_cols, measure, pick)
    wide = cells.groupBy("company_id", "year").agg(*[F.max(F.when(F.col("_target") == m, F.col("_v"))).alias(m) for m in measures])
    typed = wide.select(*table.names)
    staged = gate(typed, table, ["company_id", "year"], enforce)
    return Staged(table, staged, dropped, sheet, ["company_id", "year"])


def first_labelled_rows(sheet: DataFrame, labels: dict[str, str]) -> DataFrame:
    """The sheet's first row per ticker and measure, unchanged: all that a statement load can use, whichever companies are known later."""
    keyed = clean_ticker(sheet, "ticker", "_ticker").withColumn("_target", map_labels(F.col("line_item"), labels))
    return first_per_key(keyed.where("_ticker is not null and _target is not null"), ["_ticker", "_target"]).drop("_ticker", "_target")


def stage_profitloss(pl_sheet, company_dim, enforce=True, pick="first", measure="sales") -> Staged:
    return stage_statement(pl_sheet, company_dim, PROFITANDLOSS, PL_LABELS, PL_PERCENT_COLUMNS, enforce, pick, measure)


def stage_balancesheet(bs_sheet, company_dim, enforce=True, measure=None) -> Staged:
    return stage_statement(bs_sheet, company_dim, BALANCESHEET, BS_LABELS, None, enforce, measure=measure)


def stage_cashflow(cf_sheet, company_dim, enforce=True, measure=None) -> Staged:
    return stage_statement(cf_sheet, company_dim, CASHFLOW, CF_LABELS, None, enforce, measure=measure)


def restated_figures(pl_sheet: DataFrame, bs_sheet: DataFrame, cf_sheet: DataFrame, company_dim: DataFrame) -> DataFrame:
    """Statement figures that were reported with different values, with the first and the last one.

    A report is any cell that parses to a number; empty and unreadable cells are none.  One grouped aggregate
    per sheet finds them, without ordering the reports of a figure.
    """
    found = []
    order = F.struct(*SOURCE_ORDER)
    for sheet, table, labels, percents in (
            (pl_sheet, PROFITANDLOSS, PL_LABELS, PL_PERCENT_COLUMNS), (bs_sheet, BALANCESHEET, BS_LABELS, None),
            (cf_sheet, CASHFLOW, CF_LABELS, None)):
        cells = _stage_table(statement_cells(resolve_company_id(sheet, company_dim), labels, percents).select(
            "company_id", "year", F.col("_target").alias("measure"), *SOURCE_ORDER, "_v"), True)
        found.append(cells.where("_v is not null").groupBy("company_id", "year", "measure").agg(
            F.min_by("_v", order).alias("first_value"), F.max_by("_v", order).alias("last_value"),
            F.count("*").alias("reports"), F.min("_v").alias("least"), F.max("_v").alias("greatest"),
        ).where("least < greatest").select(F.lit(table.name).alias("table_name"), "company_id", "year", "measure",
                                           "first_value", "last_value", "reports"))
    return found[0].unionByName(found[1]).unionByName(found[2])


# ---------------------------------------------------------------------------
# Daily prices
# ---------------------------------------------------------------------------


PRICE_CLEANING = {
    "price_date": ("date", "price_date"),
    "open_price": ("double", "open_price"),
    "high_price": ("double", "high_price"),
    "low_price": ("double", "low_price"),
    "close_price": ("double", "close_price"),
    "adjusted_close": ("double", "adjusted_close"),
    "volume": ("long", "volume"),
}


def clean_prices(price_feed: DataFrame, company_dim: DataFrame) -> DataFrame:
    """Resolve companies and type the feed; every input row is kept (repeats too)."""
    return apply_cleaners(resolve_company_id(rename_columns(price_feed, PRICE_HEADERS), company_dim), PRICE_CLEANING)


def first_prices_by_ticker(price_feed: DataFrame) -> DataFrame:
    """The typed rows of a feed that can be first of their ticker and day, whichever companies are known later."""
    typed = apply_cleaners(clean_ticker(rename_columns(price_feed, PRICE_HEADERS), "ticker"), PRICE_CLEANING)
    return first_prices(typed.withColumnRenamed("ticker", "company_id")).withColumnRenamed("company_id", "ticker").drop("candidates")


def first_prices(typed: DataFrame) -> DataFrame:
    """The first row per company and day among typed feed rows with a company, date and close, and the number of such rows.

    Prices and volumes are numbers, and so is the source position, so Spark combines the rows of a key in a hash
    aggregate before the shuffle.  ``candidates`` counts them, so a ticker holding a large share of the feed moves
    one row per task and day.
    """
    measures = [c for c in STOCK_PRICES.names if c not in ("company_id", "price_date")]
    positioned, files = with_position(typed)
    complete = F.col("company_id").isNotNull() & F.col("price_date").isNotNull() & F.col("close_price").isNotNull()
    # Incomplete rows are left out inside the aggregate: a filter on cleaned columns would clean the feed twice.
    place = F.when(complete, F.col("position"))
    firsts = positioned.groupBy("company_id", "price_date").agg(
        F.min(place).alias("position"), F.count(place).alias("candidates"), *[F.min_by(c, place).alias(c) for c in measures])
    return source_of_position(firsts.where("candidates > 0"), files).select(*SOURCE_ORDER, *STOCK_PRICES.names, "candidates")


def stage_prices(price_feed: DataFrame, company_dim: DataFrame, enforce: bool = True) -> Staged:
    """Daily OHLCV: drop rows with no company, date or close, then first row per company and day.

    Exact repeats and later corrections therefore change nothing.  ``candidates`` of the rows tells how many
    input rows were not dropped.
    """
    return stage_typed_prices(clean_prices(price_feed, company_dim), price_feed, enforce)


def stage_typed_prices(typed: DataFrame, price_feed: DataFrame, enforce: bool = True) -> Staged:
    """``stage_prices`` for a feed whose rows are typed and have a ``company_id``."""
    reason = (
        F.when(F.col("company_id").isNull(), F.lit("unknown company"))
        .when(F.col("price_date").isNull(), F.lit("missing price_date"))
        .when(F.col("close_price").isNull(), F.lit("missing close_price"))
    )
    dropped = typed.withColumn("drop_reason", reason).where("drop_reason is not null").select(*SOURCE_ORDER, "ticker", "drop_reason")
    staged = gate(first_prices(typed), STOCK_PRICES, SOURCE_ORDER, enforce)
    return Staged(STOCK_PRICES, staged, dropped, price_feed, ["company_id", "price_date"])


# ---------------------------------------------------------------------------
# Flat sheets
# ---------------------------------------------------------------------------

_FLAT_KINDS = {"string": "text", "double": "double", "long": "long", "int": "int"}
_PASS_THROUGH = {"source_file", "row_num", "ticker", "received_at"}


def stage_flat(
    sheet: DataFrame, company_dim: DataFrame, table: Table, header_map: dict[str, str] | None = None,
    enforce: bool = True, materialize: bool = True,
) -> Staged:
    """Flat sheet into ``table``: map headers, clean text, type numbers, resolve tickers.

    A header naming no target column raises ``ValueError`` (the load is FAILED
    with no rows); a missing target column is stored NULL.  No first-row dedup;
    unique rules, if the table has any, run in source order.
    """
    raw = rename_columns(sheet, header_map) if header_map else sheet
    _check_headers(raw, table)
    resolved = resolve_company_id(raw, company_dim)
    typed = _typed_flat(resolved.where(F.col("company_id").isNotNull()), table)
    typed = _stage_table(typed.select(*SOURCE_ORDER, *table.names), materialize)
    return Staged(table, gate(typed, table, SOURCE_ORDER, enforce), _without_company(resolved), sheet, SOURCE_ORDER)


def _check_headers(sheet: DataFrame, table: Table) -> None:
    unknown = [c for c in sheet.columns if c not in table.names and c not in _PASS_THROUGH]
    if unknown:
        raise ValueError(f"headers name no column of {table.name}: {unknown}")


def _typed_flat(rows: DataFrame, table: Table) -> DataFrame:
    """Clean and type every column of the table but ``company_id``; columns that the rows lack are NULL."""
    targets = {c: t for c, t in table.columns if c != "company_id"}
    for c in targets:
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None).cast("string"))
    return apply_cleaners(rows, {c: (_FLAT_KINDS[t], c) for c, t in targets.items()})


def _without_company(resolved: DataFrame) -> DataFrame:
    return resolved.where(F.col("company_id").isNull()).select(*SOURCE_ORDER, "ticker", F.lit("unknown company").alias("drop_reason"))


def typed_flat_rows(sheet: DataFrame, table: Table) -> DataFrame:
    """Every row of a flat sheet with its canonical ticker and typed columns, before companies are looked up."""
    _check_headers(sheet, table)
    targets = [c for c in table.names if c != "company_id"]
    return _typed_flat(clean_ticker(sheet, "ticker"), table).select(*SOURCE_ORDER, "ticker", *targets)


def stage_typed_flat(typed: DataFrame, company_dim: DataFrame, table: Table) -> Staged:
    """``stage_flat`` for rows that ``typed_flat_rows`` made."""
    resolved = resolve_company_id(typed, company_dim)
    known = resolved.where(F.col("company_id").isNotNull()).select(*SOURCE_ORDER, *table.names)
    return Staged(table, gate(known, table, SOURCE_ORDER), _without_company(resolved), typed, SOURCE_ORDER)


def stage_analysis(sheet, company_dim, enforce=True) -> Staged:
    return stage_flat(sheet, company_dim, ANALYSIS, None, enforce)


def stage_financial_ratios(sheet, company_dim, enforce=True) -> Staged:
    return stage_flat(sheet, company_dim, FINANCIAL_RATIOS, None, enforce)


def stage_documents(sheet, company_dim, enforce=True) -> Staged:
    return stage_flat(sheet, company_dim, DOCUMENTS, None, enforce)


def stage_prosandcons(sheet, company_dim, enforce=True) -> Staged:
    return stage_flat(sheet, company_dim, PROSANDCONS, None, enforce)
