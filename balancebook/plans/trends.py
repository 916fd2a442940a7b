"""Company and sector trends over the curated tables: valuations, growth runs, ratings, indices, factsheets.

Fiscal year Y runs from 1 April Y - 1 to 31 March Y.  Windows are partitioned by company or sector over tables
with one row per day or year, so a partition is bounded by the calendar and not by the size of the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small, join_dimension
from ..operators.sums import exact_sums
from .analytics import latest_year


def fiscal_year(day: Column) -> Column:
    """The fiscal year that a date lies in."""
    return F.year(F.add_months(day, 9))


def daily_pe(prices: DataFrame, pl: DataFrame) -> DataFrame:
    """Price-earnings ratio per company and trading day, by the last earnings per share known on that day.

    Only fiscal years that had ended count, so later results never change earlier rows.  Each company's yearly
    figures fit one short array, which is joined once instead of matching dates to ranges.
    """
    known = pl.where(F.col("eps").isNotNull()).groupBy("company_id").agg(
        F.collect_list(F.struct("year", "eps")).alias("known"))
    ended = fiscal_year(F.date_add("price_date", 1)) - 1
    rows = prices.select("company_id", "price_date", "close_price").join(broadcast_if_small(known), "company_id", "left")
    rows = rows.withColumn("ended", ended).withColumn("last", F.array_max(F.filter("known", lambda x: x["year"] <= F.col("ended"))))
    return rows.select(
        "company_id", "price_date", "close_price", F.col("last.year").alias("eps_year"), F.col("last.eps").alias("eps"),
        F.when(F.col("last.eps") > 0, F.try_divide("close_price", "last.eps")).alias("pe_ratio"))


def profit_growth_runs(pl: DataFrame) -> DataFrame:
    """Each company's longest run of consecutive years with rising net profit; the latest of equally long ones.

    A missing year or profit breaks a run.  Companies without any growth year have no row.
    """
    by_year = Window.partitionBy("company_id").orderBy("year")
    rows = pl.select("company_id", "year", "net_profit").withColumns({
        "previous_year": F.lag("year").over(by_year), "profit_before": F.lag("net_profit").over(by_year)})
    growth = rows.where("year = previous_year + 1 and net_profit > profit_before")
    runs = growth.withColumn("run", F.col("year") - F.row_number().over(by_year)).groupBy("company_id", "run").agg(
        F.count("*").cast("int").alias("growth_years"), F.min("year").alias("start_year"), F.max("year").alias("end_year"),
        F.min_by("profit_before", "year").alias("profit_before"), F.max_by("net_profit", "year").alias("profit_end"))
    best = F.max(F.struct("growth_years", "end_year", "start_year", "profit_before", "profit_end")).alias("best")
    return runs.groupBy("company_id").agg(best).select(
        "company_id", *[f"best.{c}" for c in ("growth_years", "start_year", "end_year", "profit_before", "profit_end")])


def rating_outcomes(analysis: DataFrame, prices: DataFrame) -> DataFrame:
    """Analyst ratings per fiscal year, and the mean price change of the rated shares in the year after.

    Ratings are compared in upper case; NULL is a group of its own.  A change needs a price in both years.
    """
    year_end = prices.groupBy("company_id", fiscal_year(F.col("price_date")).alias("year")).agg(
        F.max_by("close_price", "price_date").alias("price"))
    after = year_end.select("company_id", (F.col("year") - 1).alias("year"), F.col("price").alias("next_price"))
    rated = analysis.select("company_id", "year", F.upper("analyst_rating").alias("rating"))
    rows = rated.join(year_end, ["company_id", "year"], "left").join(after, ["company_id", "year"], "left")
    change = (F.try_divide("next_price", "price") - 1) * 100
    return rows.groupBy("year", "rating").agg(
        F.count("*").alias("companies"), F.count(change).alias("priced_companies"), F.avg(change).alias("avg_return_pct"))


def sector_price_index(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Equal-weighted price index per sector and trading day, starting at 100.

    A company's return compares its close with its previous stored one, however long ago.  A day without returns
    leaves the index unchanged.
    """
    days = Window.partitionBy("company_id").orderBy("price_date")
    returns = prices.select("company_id", "price_date", (
        F.try_divide("close_price", F.lag("close_price").over(days)) - 1).alias("change"))
    daily = join_dimension(returns, companies.select("company_id", "sector_id"), on="company_id").groupBy(
        "sector_id", "price_date").agg(F.count("change").alias("companies"), F.avg("change").alias("sector_return"))
    so_far = Window.partitionBy("sector_id").orderBy("price_date").rowsBetween(Window.unboundedPreceding, 0)
    growth = F.sum(F.coalesce(F.log1p("sector_return"), F.lit(0.0))).over(so_far)
    return daily.withColumn("index_value", 100 * F.exp(growth))


def sector_year_rollup(panel: DataFrame, sectors: DataFrame) -> DataFrame:
    """Total sales and net profit per sector and fiscal year, with the number of companies behind them."""
    rows = exact_sums(panel, ["sector_id", "year"], ["sales", "net_profit"], F.count("*").alias("companies"))
    return join_dimension(rows, sectors.select("sector_id", "sector_name"), on="sector_id", how="left").select(
        "sector_id", "year", "sector_name", "companies", F.col("sales_n").alias("sales_companies"),
        F.col("net_profit_n").alias("profit_companies"), F.col("sales_sum").alias("total_sales"),
        F.col("net_profit_sum").alias("total_net_profit"))


def company_factsheet(companies: DataFrame, sectors: DataFrame, pl: DataFrame, prices: DataFrame, documents: DataFrame,
                      points: DataFrame) -> DataFrame:
    """One row per company: latest results, last price, newest annual report, and its distinct pros and cons."""
    results = latest_year(pl.select("company_id", "year", "sales", "net_profit"))
    last = prices.groupBy("company_id").agg(
        F.max("price_date").alias("price_date"), F.max_by("close_price", "price_date").alias("close_price"))
    newest = F.min(F.struct((-F.col("year")).alias("age"), "url"))
    reports = documents.where("doc_type = 'ANNUAL_REPORT' and year is not null").groupBy("company_id").agg(
        newest["url"].alias("annual_report_url"))
    listed = lambda kind: F.array_sort(F.collect_set(F.when(F.col("type") == kind, F.col("description"))))
    said = points.groupBy("company_id").agg(listed("PRO").alias("pros"), listed("CON").alias("cons"))
    out = join_dimension(companies.select("company_id", "ticker", "company_name", "sector_id"),
                         sectors.select("sector_id", "sector_name"), on="sector_id", how="left")
    for part in (results, last, reports, said):
        out = out.join(part, "company_id", "left")
    none = F.array().cast("array<string>")
    return out.select(
        "company_id", "ticker", "company_name", "sector_name", "year", "sales", "net_profit", "price_date", "close_price",
        "annual_report_url", F.coalesce("pros", none).alias("pros"), F.coalesce("cons", none).alias("cons"))
