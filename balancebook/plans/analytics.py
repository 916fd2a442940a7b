"""Analytics over the curated tables: latest-year rankings, growth, leverage, dividends, prices.

Every query takes curated DataFrames, so it runs the same over freshly staged
loads or over stored tables.  Shared shapes:

* *latest row* per company is a grouped ``max_by`` (partial aggregation, no
  per-company window), taken before any metric filter, so a NULL metric in a
  company's latest year drops that company rather than falling back;
* *top-k* is ``orderBy(metric desc, ticker).limit(k)``, which Spark runs as a
  per-partition top-k plus a k-row merge; ranks are then computed over the
  k kept rows only;
* dimensions (companies, sectors) are joined last, with size-checked broadcasts.

Values round half away from zero to 2 places unless stated.  Where the
original definitions carry quirks, they are kept on purpose: ``sales_billion_inr``
divides crore by 10,000, and the CAGR exponent uses the count of positive-sales
years minus one rather than the span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small, join_dimension
from ..operators.sums import exact_sums


def latest_year(df: DataFrame) -> DataFrame:
    """Each company's row for its own greatest year, all columns unchanged."""
    cols = [c for c in df.columns if c != "company_id"]
    latest = df.where(F.col("year").isNotNull()).groupBy("company_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("year")).alias("_r")
    )
    return latest.select("company_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def with_company(df: DataFrame, companies: DataFrame, sectors: DataFrame) -> DataFrame:
    """Inner-join the company (name, ticker) and left-join its sector name."""
    comp = companies.select("company_id", "company_name", "ticker", "sector_id")
    sec = sectors.select("sector_id", "sector_name")
    out = join_dimension(df, comp, on="company_id", how="inner")
    return join_dimension(out, sec, on="sector_id", how="left")


def r2(c: Column | str, places: int = 2) -> Column:
    """Round half away from zero."""
    return F.round(F.col(c) if isinstance(c, str) else c, places)


def _rank_within(kept: DataFrame, metric: str, out: str) -> DataFrame:
    """Rank = 1 + the number of kept rows with a strictly greater metric.

    ``kept`` is bounded (a top-k result), so the distinct metric values are few;
    they are counted, turned into ranks, and joined back on the value.
    """
    values = kept.groupBy(metric).agg(F.count(F.lit(1)).alias("_n"))
    ranks = values.select(
        metric,
        (F.coalesce(F.sum("_n").over(Window.orderBy(F.desc(metric)).rowsBetween(Window.unboundedPreceding, -1)),
                    F.lit(0)) + 1).cast("int").alias(out),
    )
    return kept.join(F.broadcast(ranks), on=metric, how="inner")


def _top(cands: DataFrame, metric: str, k: int, rank_col: str) -> DataFrame:
    kept = cands.orderBy(F.desc(metric), F.asc("ticker")).limit(k)
    return _rank_within(kept, metric, rank_col)


def top_revenue(pl: DataFrame, companies: DataFrame, sectors: DataFrame, limit: int = 10) -> DataFrame:
    """Companies ranked by latest-year sales; every rank up to ``limit`` kept, ties included."""
    cands = latest_year(pl.select("company_id", "year", "sales")).where(F.col("sales").isNotNull())
    top = cands.orderBy(F.desc("sales")).limit(limit)
    threshold = top.agg(F.min("sales").alias("_threshold"))
    kept = cands.crossJoin(F.broadcast(threshold)).where(F.col("sales") >= F.col("_threshold")).drop("_threshold")
    ranked = _rank_within(kept, "sales", "revenue_rank")
    out = with_company(ranked, companies, sectors)
    return out.select(
        "revenue_rank", "company_name", "ticker", "sector_name", "year",
        r2("sales").alias("sales_cr"), r2(F.col("sales") / 10000).alias("sales_billion_inr"),
    ).orderBy("revenue_rank", "ticker")


def _latest_top(df: DataFrame, metric: str, cond: Column, companies, sectors, k: int, rank_col: str) -> DataFrame:
    cands = latest_year(df).where(cond)
    cands = with_company(cands, companies, sectors)
    return _top(cands, metric, k, rank_col)


def top_roe(analysis: DataFrame, companies: DataFrame, sectors: DataFrame, limit: int = 10) -> DataFrame:
    """Top companies by return on equity in their latest analysis year."""
    top = _latest_top(analysis.select("company_id", "year", "roe", "roce"), "roe", F.col("roe").isNotNull(),
                      companies, sectors, limit, "roe_rank")
    return top.select("roe_rank", "company_name", "ticker", "sector_name", "year",
                      r2("roe").alias("roe_pct"), r2("roce").alias("roce_pct")).orderBy("roe_rank", "ticker")


def top_margin(pl: DataFrame, companies: DataFrame, sectors: DataFrame, limit: int = 10) -> DataFrame:
    """Top companies by positive operating margin in their latest P&L year."""
    top = _latest_top(pl.select("company_id", "year", "opm_percent", "sales", "operating_profit"), "opm_percent",
                      F.col("opm_percent") > 0, companies, sectors, limit, "opm_rank")
    return top.select(
        "opm_rank", "company_name", "ticker", "sector_name", "year", r2("opm_percent").alias("opm_pct"),
        r2("sales").alias("sales_cr"), r2("operating_profit").alias("op_profit_cr"),
    ).orderBy("opm_rank", "ticker")


def top_eps(pl: DataFrame, companies: DataFrame, sectors: DataFrame, limit: int = 10) -> DataFrame:
    """Top companies by positive earnings per share in their latest P&L year."""
    top = _latest_top(pl.select("company_id", "year", "eps", "net_profit", "sales"), "eps", F.col("eps") > 0,
                      companies, sectors, limit, "eps_rank")
    return top.select(
        "eps_rank", "company_name", "ticker", "sector_name", "year", r2("eps").alias("eps_rs"),
        r2("net_profit").alias("net_profit_cr"), r2("sales").alias("sales_cr"),
    ).orderBy("eps_rank", "ticker")


def sector_profit(pl: DataFrame, companies: DataFrame, sectors: DataFrame) -> DataFrame:
    """Profit by sector over each company's latest P&L year with a net profit."""
    rows = latest_year(pl.select("company_id", "year", "net_profit", "opm_percent")).where(
        F.col("net_profit").isNotNull())
    rows = with_company(rows, companies, sectors)
    agg = exact_sums(
        rows, ["sector_name"], ["net_profit", "opm_percent"], F.count_distinct("company_id").alias("company_count"),
        F.min("net_profit").alias("least"), F.max("net_profit").alias("greatest"))
    return agg.select(
        "sector_name", F.col("company_count").cast("long").alias("company_count"),
        r2("net_profit_mean").alias("avg_net_profit_cr"), r2("net_profit_sum").alias("total_net_profit_cr"),
        r2("opm_percent_mean").alias("avg_opm_pct"),
        r2("least").alias("min_net_profit_cr"), r2("greatest").alias("max_net_profit_cr"),
    ).orderBy(F.desc("total_net_profit_cr"), F.asc_nulls_last("sector_name"))


def revenue_cagr(pl: DataFrame, companies: DataFrame, sectors: DataFrame, limit: int = 10,
                 min_years: int = 3) -> DataFrame:
    """Top companies by compound annual sales growth over their positive-sales years.

    n is the number of such years minus one (gaps are not counted); at least
    ``min_years`` are needed.  Ranking uses the rounded growth rate.
    """
    pos = pl.select("company_id", "year", "sales").where(F.col("sales") > 0)
    span = pos.groupBy("company_id").agg(
        F.min("year").alias("start_year"), F.max("year").alias("end_year"),
        F.min_by("sales", "year").alias("sales_start"), F.max_by("sales", "year").alias("sales_end"),
        F.count_distinct("year").alias("n_years"),
    ).where(F.col("n_years") >= min_years)
    growth = (F.pow(F.try_divide(F.col("sales_end"), F.col("sales_start")), F.try_divide(F.lit(1.0), F.col("n_years") - 1)) - 1) * 100
    cands = span.withColumn("revenue_cagr_pct", r2(growth))
    cands = with_company(cands, companies, sectors)
    top = _top(cands, "revenue_cagr_pct", limit, "cagr_rank")
    return top.select(
        "cagr_rank", "company_name", "ticker", "sector_name", "start_year", "end_year",
        r2("sales_start").alias("sales_start_cr"), r2("sales_end").alias("sales_end_cr"), "revenue_cagr_pct",
    ).orderBy("cagr_rank", "ticker")


def high_leverage(analysis: DataFrame, bs: DataFrame, companies: DataFrame, sectors: DataFrame,
                  limit: int = 15, threshold: float = 1.0) -> DataFrame:
    """Most leveraged companies by latest debt-to-equity above ``threshold``, with that year's balance sheet."""
    top = _latest_top(analysis.select("company_id", "year", "debt_to_equity", "interest_cover"), "debt_to_equity",
                      F.col("debt_to_equity") > threshold, companies, sectors, limit, "leverage_rank")
    sheet = bs.select("company_id", "year", "borrowings", "equity_capital", "reserves")
    out = top.join(sheet, on=["company_id", "year"], how="left")
    return out.select(
        "leverage_rank", "company_name", "ticker", "sector_name", "year", r2("debt_to_equity").alias("debt_to_equity"),
        r2("borrowings").alias("total_borrowings_cr"),
        r2(F.col("equity_capital") + F.coalesce(F.col("reserves"), F.lit(0.0))).alias("net_worth_cr"),
        r2("interest_cover").alias("interest_cover_x"),
    ).orderBy("leverage_rank", "ticker")


def cash_rich(cf: DataFrame, bs: DataFrame, companies: DataFrame, sectors: DataFrame, limit: int = 10) -> DataFrame:
    """Largest operating cash flow in the latest cash-flow year, with that year's investments."""
    flows = cf.select("company_id", "year", "cash_from_operating", "cash_from_investing", "cash_from_financing",
                      "net_cash_flow")
    top = _latest_top(flows, "cash_from_operating", F.col("cash_from_operating").isNotNull(), companies, sectors,
                      limit, "cf_rank")
    out = top.join(bs.select("company_id", "year", "investments"), on=["company_id", "year"], how="left")
    return out.select(
        "cf_rank", "company_name", "ticker", "sector_name", "year",
        r2("cash_from_operating").alias("operating_cf_cr"), r2("cash_from_investing").alias("investing_cf_cr"),
        r2("cash_from_financing").alias("financing_cf_cr"), r2("net_cash_flow").alias("net_cash_flow_cr"),
        r2("investments").alias("investments_cr"),
    ).orderBy("cf_rank", "ticker")


def year_ago(d: Column) -> Column:
    """Same month and day one year earlier; 29 February maps to 1 March."""
    return F.date_add(F.add_months(F.trunc(d, "MM"), -12), F.dayofmonth(d) - 1)


def range_52w(prices: DataFrame, companies: DataFrame, sectors: DataFrame, limit: int = 20) -> DataFrame:
    """Where each stock trades in its 52-week range; the ``limit`` furthest below their high.

    Per company the last date and its close come from one aggregate; the
    window statistics from a second aggregate over rows joined to that
    per-company summary (one row per company, broadcast when checked small).
    """
    p = prices.select("company_id", "price_date", "high_price", "low_price", "close_price")
    last = p.groupBy("company_id").agg(
        F.max("price_date").alias("as_of_date"), F.max_by("close_price", "price_date").alias("current_price")
    ).withColumn("_start", year_ago(F.col("as_of_date")))
    window = p.join(broadcast_if_small(last), on="company_id").where(
        F.col("price_date").between(F.col("_start"), F.col("as_of_date"))
    )
    stats = window.groupBy("company_id", "as_of_date", "current_price").agg(
        F.max("high_price").alias("high_52w"), F.min("low_price").alias("low_52w")
    ).where(F.col("high_52w") > F.col("low_52w"))
    c, hi, lo = F.col("current_price"), F.col("high_52w"), F.col("low_52w")
    metrics = stats.select(
        "company_id", "as_of_date", r2(c).alias("current_price"), r2(hi).alias("high_52w"), r2(lo).alias("low_52w"),
        r2(F.try_divide(c - lo, hi - lo) * 100, 1).alias("pct_of_52w_range"),
        r2((F.try_divide(c, hi) - 1) * 100).alias("pct_from_52w_high"),
        r2((F.try_divide(c, lo) - 1) * 100).alias("pct_from_52w_low"),
    )
    out = with_company(metrics, companies, sectors)
    return out.orderBy(F.asc("pct_from_52w_high"), F.asc("ticker")).limit(limit).select(
        "company_name", "ticker", "sector_name", "as_of_date", "current_price", "high_52w", "low_52w",
        "pct_of_52w_range", "pct_from_52w_high", "pct_from_52w_low",
    )


def dividend_leaders(pl: DataFrame, ratios: DataFrame, companies: DataFrame, sectors: DataFrame,
                     limit: int = 10, recent_years: int = 3) -> DataFrame:
    """Top dividend payers in their latest year by yield, with their recent average payout.

    The recent window starts ``recent_years - 1`` years before the table-wide
    latest P&L year.  The rank counts all candidates with a strictly greater
    raw yield (NULL yields last); it is computed for the kept rows with one
    aggregate over the candidates, without pairing rows.
    """
    cands = latest_year(pl.select("company_id", "year", "dividend_payout", "eps", "net_profit")).where(
        F.col("dividend_payout") > 0)
    cands = cands.join(ratios.select("company_id", "year", "dividend_yield"), on=["company_id", "year"], how="left")
    cands = with_company(cands, companies, sectors)
    y = pl.agg(F.max("year").alias("_y"))
    paid = pl.select("company_id", "year", "dividend_payout").where(F.col("dividend_payout").isNotNull()) \
        .crossJoin(F.broadcast(y)).where(F.col("year") >= F.col("_y") - (recent_years - 1))
    recent = exact_sums(paid, ["company_id"], ["dividend_payout"]).select(
        "company_id", F.col("dividend_payout_mean").alias("_avg"), F.col("dividend_payout_n").alias("data_years"))
    keyed = cands.withColumn("div_yield_pct", r2("dividend_yield", 4)).withColumn(
        "div_payout_pct", r2("dividend_payout"))
    kept = keyed.orderBy(F.desc_nulls_last("div_yield_pct"), F.desc("div_payout_pct"), F.asc("ticker")).limit(limit)
    # Rank against every candidate: gather the kept yields into one bounded row,
    # count greater candidates per kept position in a single aggregate.
    pos = kept.withColumn("_pos", F.row_number().over(
        Window.orderBy(F.desc_nulls_last("div_yield_pct"), F.desc("div_payout_pct"), F.asc("ticker"))))
    kept_arr = pos.agg(F.collect_list(F.struct("_pos", "dividend_yield")).alias("_kept"))
    probe = cands.select(F.col("dividend_yield").alias("_y")).crossJoin(F.broadcast(kept_arr))
    counts = probe.agg(*[
        F.sum(F.when(
            F.when(F.try_element_at(F.array_sort("_kept"), F.lit(i)).getField("dividend_yield").isNull(),
                   F.col("_y").isNotNull())
            .otherwise(F.col("_y") > F.try_element_at(F.array_sort("_kept"), F.lit(i)).getField("dividend_yield")),
            1).otherwise(0)).alias(f"_g{i}")
        for i in range(1, limit + 1)
    ])
    greater = counts.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("_pos"), F.col(f"_g{i}").alias("_greater")) for i in range(1, limit + 1)
    ])).alias("_s")).select("_s._pos", "_s._greater")
    ranked = pos.join(F.broadcast(greater), on="_pos").withColumn("div_rank", (F.col("_greater") + 1).cast("int"))
    out = ranked.join(recent, on="company_id", how="left")
    return out.select(
        "div_rank", "company_name", "ticker", "sector_name", "year", "div_payout_pct",
        r2("_avg").alias("avg_div_payout_3yr"), "div_yield_pct", r2("eps").alias("eps_rs"),
        r2("net_profit").alias("net_profit_cr"), "data_years",
    ).orderBy(F.desc_nulls_last("div_yield_pct"), F.desc("div_payout_pct"), F.asc("ticker"))


PANEL_MEASURES = {
    "pl": ["sales", "net_profit", "opm_percent"],
    "bs": ["total_assets", "borrowings"],
    "cf": ["cash_from_operating"],
    "analysis": ["roe", "debt_to_equity"],
    "ratios": ["pe_ratio", "dividend_yield"],
}


def company_year_panel(pl, bs, cf, analysis, ratios, companies: DataFrame) -> DataFrame:
    """One wide row per company and year present in any of the five annual tables.

    Instead of four chained full outer joins (four shuffles), the five inputs
    are unioned with their own measures filled and regrouped once on the key;
    each key has at most one row per table, so ``max`` returns that row's value.
    """
    frames = {"pl": pl, "bs": bs, "cf": cf, "analysis": analysis, "ratios": ratios}
    all_measures = [m for ms in PANEL_MEASURES.values() for m in ms]
    parts = []
    for name, df in frames.items():
        sel = [F.col("company_id"), F.col("year")]
        for m in all_measures:
            sel.append(F.col(m) if m in PANEL_MEASURES[name] else F.lit(None).cast("double").alias(m))
        parts.append(df.select(*sel))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    wide = union.groupBy("company_id", "year").agg(*[F.max(m).alias(m) for m in all_measures])
    comp = companies.select("company_id", "ticker", "sector_id")
    out = join_dimension(wide, comp, on="company_id", how="left")
    return out.select("company_id", "year", "ticker", "sector_id", *all_measures)


def sector_opm_quantiles(pl: DataFrame, companies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of operating margin per sector (exact row counts).

    ``percentile_approx`` keeps a bounded sketch per group and returns values
    that occur in the data, with rank error at most n / ``accuracy``.
    """
    rows = join_dimension(pl.where(F.col("opm_percent").isNotNull()).select("company_id", "opm_percent"),
                          companies.select("company_id", "sector_id"), on="company_id", how="inner")
    q = rows.groupBy("sector_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("opm_percent", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("sector_id", "n_rows", F.col("_q")[0].alias("opm_p50"), F.col("_q")[1].alias("opm_p90"))


TRADING_DAYS_PER_YEAR = 252


def price_volatility(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Per company and calendar year: trading days, price return and annualised volatility.

    Daily log returns compare each stored close with the company's previous
    stored close.  The window is partitioned by company and ordered by day;
    ``stock_prices`` holds one row per company and day, so a partition is
    bounded by the number of trading days however large the feed grows.
    Volatility is the sample standard deviation of the year's daily returns
    times the square root of 252, in percent; the return compares the year's
    last close with its first.
    """
    w = Window.partitionBy("company_id").orderBy("price_date")
    p = prices.select("company_id", "price_date", "close_price").where(F.col("close_price") > 0)
    r = p.withColumn("_ret", F.log(F.col("close_price") / F.lag("close_price").over(w)))
    yearly = r.groupBy("company_id", F.year("price_date").alias("year")).agg(
        F.count(F.lit(1)).alias("trading_days"),
        F.min_by("close_price", "price_date").alias("_first"),
        F.max_by("close_price", "price_date").alias("_last"),
        F.stddev_samp("_ret").alias("_sd"),
    )
    out = yearly.select(
        "company_id", "year", F.col("trading_days").cast("long").alias("trading_days"),
        r2((F.col("_last") / F.col("_first") - 1) * 100).alias("annual_return_pct"),
        r2(F.col("_sd") * F.sqrt(F.lit(float(TRADING_DAYS_PER_YEAR))) * 100).alias("volatility_pct"),
    )
    out = join_dimension(out, companies.select("company_id", "ticker"), on="company_id", how="inner")
    return out.select("company_id", "ticker", "year", "trading_days", "annual_return_pct", "volatility_pct")
