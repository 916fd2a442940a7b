"""Histories of daily prices: turns of trend, missing stretches, and every version of a price.

Windows are partitioned by company over one row per trading day, or by company and day over the feed, so the
calendar bounds a company's rows, and a day's deliveries those of a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..schema import SOURCE_ORDER, STOCK_PRICES
from ..session import checkpoint_df
from .loads import check_violations, clean_prices


def price_trends(prices: DataFrame, short: int = 50, long: int = 200) -> DataFrame:
    """Days on which a share's short average price crossed its long one.

    Averages cover the last stored prices, however far apart these are.  Equal averages keep the trend of the day
    before, and a company's first trend is no turn.
    """
    days = Window.partitionBy("company_id").orderBy("price_date")
    last = lambda n: F.round(F.avg("close_price").over(days.rowsBetween(1 - n, 0)), 6)
    rows = prices.select("company_id", "price_date", "close_price", F.row_number().over(days).alias("nth"),
                         last(short).alias(f"avg_{short}"), last(long).alias(f"avg_{long}")).where(F.col("nth") >= long)
    rising = F.when(F.col(f"avg_{short}") > F.col(f"avg_{long}"), "rising").when(F.col(f"avg_{short}") < F.col(f"avg_{long}"), "falling")
    rows = rows.withColumn("trend", F.last(rising, ignorenulls=True).over(days.rowsBetween(Window.unboundedPreceding, 0)))
    return rows.withColumn("before", F.lag("trend").over(days)).where("trend <> before").select(
        "company_id", "price_date", "trend", "close_price", f"avg_{short}", f"avg_{long}")


def price_gaps(prices: DataFrame) -> DataFrame:
    """Stretches of trading days without a price of a company, between its first and last price.

    A trading day is a date on which at least half of the companies have a price whose first and last prices enclose
    it.  The calendar of such dates is numbered once; a company's prices then tell the missing numbers, without
    listing every day of every company.
    """
    prices = prices.select("company_id", "price_date", "close_price")
    spans = prices.groupBy("company_id").agg(F.min("price_date").alias("first"), F.max("price_date").alias("last"))
    starts = spans.groupBy(F.col("first").alias("price_date")).agg(F.count("*").alias("starts"))
    ends = spans.groupBy(F.date_add("last", 1).alias("price_date")).agg(F.count("*").alias("ends"))
    dates = prices.groupBy("price_date").agg(F.count("*").alias("priced")).unionByName(starts, True).unionByName(ends, True)
    so_far = Window.orderBy("price_date").rowsBetween(Window.unboundedPreceding, 0)  # one row per calendar date
    sums = dates.groupBy("price_date").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("priced", "starts", "ends")])
    open_spans = F.sum(F.col("starts") - F.col("ends")).over(so_far)
    trading = (F.col("priced") > 0) & (2 * F.col("priced") >= F.col("open"))
    calendar = checkpoint_df(sums.withColumn("open", open_spans).withColumn("trading", trading).select(
        "price_date", "trading", F.sum(F.col("trading").cast("int")).over(so_far).alias("number")))

    # A company's prices by the number of trading days so far: those after a trading day without a price share its number.
    parts = prices.join(broadcast_if_small(calendar), "price_date").groupBy("company_id", "number").agg(
        F.max("trading").alias("has_price"), F.min_by("close_price", "price_date").alias("first_close"),
        F.max_by("close_price", "price_date").alias("last_close"))
    by_number = Window.partitionBy("company_id").orderBy("number")
    edges = parts.withColumns({"number_before": F.lag("number").over(by_number), "close_then": F.lag("first_close").over(by_number),
                               "number_after": F.lead("number").over(by_number)})
    edges = edges.where("has_price or number_before is null or number_after is null").withColumns({
        "from": F.lag("number").over(by_number) + 1, "to": F.col("number") - F.col("has_price").cast("int"),
        "close_before": F.lag("last_close").over(by_number)})
    inside = F.col("has_price") & (F.col("number_before") == F.col("to"))  # a price on another date after the gap's last day
    gaps = edges.where(F.col("from") <= F.col("to")).select(
        "company_id", "from", "to", "close_before", F.when(inside, F.col("close_then")).otherwise(F.col("first_close")).alias("close_after"))
    day = lambda number, name: broadcast_if_small(calendar.where("trading").select(F.col("number").alias(number), F.col("price_date").alias(name)))
    return gaps.join(day("from", "gap_start"), "from").join(day("to", "gap_end"), "to").select(
        "company_id", "gap_start", "gap_end", (F.col("to") - F.col("from") + 1).cast("long").alias("days_missing"), "close_before", "close_after")


def price_versions(price_feed: DataFrame, company_dim: DataFrame) -> DataFrame:
    """Every version of each daily price in order of arrival, with the time from which and until which it held.

    A delivery whose figures equal those that arrived before it starts no version.
    """
    figures = [c for c in STOCK_PRICES.names if c not in ("company_id", "price_date")]
    typed = checkpoint_df(clean_prices(price_feed, company_dim).select("company_id", "price_date", *figures, "received_at", *SOURCE_ORDER))
    valid = typed.where("company_id is not null and price_date is not null and close_price is not null").where(
        F.size(check_violations(STOCK_PRICES.rules)) == 0)
    arrival = Window.partitionBy("company_id", "price_date").orderBy("received_at", *SOURCE_ORDER)
    figure = F.struct(*figures)
    started = valid.withColumn("same", F.lag(figure).over(arrival).eqNullSafe(figure)).where("not same")
    return started.select("company_id", "price_date", F.row_number().over(arrival).alias("version"), *figures,
                          F.col("received_at").alias("valid_from"), F.lead("received_at").over(arrival).alias("valid_to"))
