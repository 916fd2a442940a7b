"""Company screens over the yearly tables: cash flow, financial strength, peers and yields.

Fiscal year Y runs from 1 April Y - 1 to 31 March Y.  Windows are partitioned by company over one row per year.
Places among the companies of a year or sector come from one range-partitioned numbering instead, so no task
holds a whole year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..operators.ordering import number_in_order
from .trends import fiscal_year

PEER_MEASURES = ["opm_percent", "roe", "debt_to_equity", "pe_ratio", "dividend_yield"]


def year_figures(*tables: tuple[DataFrame, list[str]]) -> DataFrame:
    """One row per company and year in any table, with the named figures of each; one shuffle for all tables."""
    parts = [table.select("company_id", "year", *figures) for table, figures in tables]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows.groupBy("company_id", "year").agg(*[F.max(c).alias(c) for _, figures in tables for c in figures])


def with_year_before(df: DataFrame, figures: list[str]) -> DataFrame:
    """Add ``<figure>_before``: the company's figure of the fiscal year before, NULL where that year is missing."""
    years = Window.partitionBy("company_id").orderBy("year")
    follows = F.lag("year").over(years) == F.col("year") - 1
    return df.withColumns({f"{c}_before": F.when(follows, F.lag(c).over(years)) for c in figures})


def with_rank(df: DataFrame, groups: list[str], value: str, rank: str) -> DataFrame:
    """Add ``rank``, 1 plus the number of the group's rows with a greater value; ``peers``, their number; and ``median``.

    ``groups`` and ``value`` must not be NULL.  Rows are numbered by group and falling value over all tasks; a group's
    first number and size then tell every row's place and where the middle is.
    """
    placed = number_in_order(df.withColumn("_down", -F.col(value)), [*groups, "_down"], out="_place").drop("_down")
    sizes = placed.groupBy(*groups).agg(F.min("_place").alias("_start"), F.count("*").alias("peers"))
    placed = placed.join(broadcast_if_small(sizes), groups).withColumn("_place", F.col("_place") - F.col("_start"))
    middle = (F.col("_place") == F.floor((F.col("peers") - 1) / 2)) | (F.col("_place") == F.floor(F.col("peers") / 2))
    medians = placed.groupBy(*groups).agg((F.sum(F.when(middle, F.col(value))) / F.count_if(middle)).alias("median"))
    ties = placed.groupBy(*groups, value).agg((F.min("_place") + 1).cast("int").alias(rank))
    return (placed.join(broadcast_if_small(ties), [*groups, value]).join(broadcast_if_small(medians), groups)
            .select(*df.columns, rank, "peers", "median"))


def free_cash_flow(cf: DataFrame, bs: DataFrame, pl: DataFrame) -> DataFrame:
    """Operating cash flow less capital expenditure per company and year, ranked within the year.

    Capital expenditure is the growth of fixed assets and work in progress since the year before, plus depreciation.
    Years that lack one of the figures, such as a company's first, have no row.
    """
    figures = year_figures((cf, ["cash_from_operating"]), (bs, ["fixed_assets", "cwip"]), (pl, ["depreciation"]))
    assets = F.col("fixed_assets") + F.col("cwip")
    before = F.col("fixed_assets_before") + F.col("cwip_before")
    rows = with_year_before(figures, ["fixed_assets", "cwip"]).withColumn("spent", assets - before + F.col("depreciation")).select(
        "company_id", "year", "cash_from_operating", F.round("spent", 4).alias("capex"),
        F.round(F.col("cash_from_operating") - F.col("spent"), 4).alias("free_cash_flow")).where("free_cash_flow is not null")
    return with_rank(rows, ["year"], "free_cash_flow", "fcf_rank").drop("peers", "median")


def financial_strength(pl: DataFrame, bs: DataFrame, cf: DataFrame, analysis: DataFrame) -> DataFrame:
    """Nine yes-or-no signals per company and P&L year, how many are true and how many are known.

    Three look at the year alone, the others at the change since the year before.  A signal is NULL
    where one of its figures is missing or it would divide by zero.
    """
    figures = year_figures(
        (pl.withColumn("reported", F.lit(True)), ["net_profit", "sales", "opm_percent", "reported"]),
        (bs, ["total_assets", "borrowings", "equity_capital"]), (cf, ["cash_from_operating"]), (analysis, ["current_ratio"]))
    compared = ["net_profit", "sales", "opm_percent", "total_assets", "borrowings", "equity_capital", "current_ratio"]
    rows = with_year_before(figures, compared).where("reported")
    grew = lambda figure: figure("") > figure("_before")
    plain = lambda c: lambda when: F.col(c + when)
    per_asset = lambda c: lambda when: F.try_divide(c + when, "total_assets" + when)
    less_debt = per_asset("borrowings")("") < per_asset("borrowings")("_before")
    signals: dict[str, Column] = {
        "profitable": F.col("net_profit") > 0,
        "cash_positive": F.col("cash_from_operating") > 0,
        "cash_backed": F.col("cash_from_operating") > F.col("net_profit"),
        "return_up": grew(per_asset("net_profit")),
        "debt_down": less_debt,
        "liquidity_up": grew(plain("current_ratio")),
        "no_new_shares": ~grew(plain("equity_capital")),
        "margin_up": grew(plain("opm_percent")),
        "turnover_up": grew(per_asset("sales")),
    }
    rows = rows.select("company_id", "year", *[signal.alias(name) for name, signal in signals.items()])
    count = lambda test: sum((test(F.col(name)).cast("int") for name in signals), F.lit(0))
    return rows.withColumns({"score": count(lambda s: F.coalesce(s, F.lit(False))), "known": count(lambda s: s.isNotNull())})


def peer_comparison(panel: DataFrame) -> DataFrame:
    """Every company's place in its sector, per year and measure, with the sector's median.

    The greatest value ranks first for every measure, debt too.
    """
    values = panel.unpivot(["company_id", "year", "sector_id"], PEER_MEASURES, "measure", "value").where("value is not null")
    return with_rank(values, ["sector_id", "year", "measure"], "value", "sector_rank").select(
        "company_id", "year", "measure", "sector_id", "value", "peers", F.col("median").alias("sector_median"), "sector_rank")


def yield_comparison(ratios: DataFrame, pl: DataFrame, prices: DataFrame) -> DataFrame:
    """Reported dividend and earnings yields beside those that statements and the year's last price give, in percent."""
    year_end = prices.groupBy("company_id", fiscal_year(F.col("price_date")).alias("year")).agg(
        F.max_by("close_price", "price_date").alias("year_end_price"))
    rows = (ratios.select("company_id", "year", "dividend_yield", "earnings_yield")
            .join(pl.select("company_id", "year", "eps", "dividend_payout"), ["company_id", "year"], "left")
            .join(year_end, ["company_id", "year"], "left"))
    return rows.select(
        "company_id", "year", "dividend_yield", "earnings_yield", (F.col("dividend_yield") <= F.col("earnings_yield")).alias("covered"),
        "year_end_price", (F.try_divide("eps", "year_end_price") * 100).alias("own_earnings_yield"),
        F.when(F.col("eps") > 0, F.try_divide(F.col("eps") * F.col("dividend_payout"), "year_end_price")).alias("own_dividend_yield"))
