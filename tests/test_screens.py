"""Screens, price histories and load faults against plain Python on small tables made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import defaultdict

import pytest

from balancebook.plans import load_faults, screens
from balancebook.plans import loads as L
from balancebook.plans.price_history import price_gaps, price_trends, price_versions

START = dt.date(2020, 1, 1)
PRICES = "company_id long, price_date date, close_price double"


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


@pytest.fixture(scope="module")
def prices():
    """Prices on most weekdays, and on a few weekend days that are no trading days."""
    rng = random.Random(5)
    days = [START + dt.timedelta(i) for i in range(90)]
    return {(c, d): float(rng.randint(1, 9)) for c in range(7) for d in days[c * 3 : 90 - c * 5]
            if rng.random() < (0.75 if d.weekday() < 5 else 0.1)}


def test_gaps_equal_a_walk_through_the_calendar(spark, prices):
    own = defaultdict(list)
    for c, d in sorted(prices):
        own[c].append(d)
    trading = [d for d in sorted({d for _, d in prices})
               if 2 * sum(d in x for x in own.values()) >= sum(x[0] <= d <= x[-1] for x in own.values())]
    expected = []
    for c, dates in own.items():
        gap = []
        for d in [*(d for d in trading if dates[0] <= d <= dates[-1]), None]:
            if d is not None and d not in dates:
                gap.append(d)
            elif gap:
                before, after = max(x for x in dates if x < gap[0]), min(x for x in dates if x > gap[-1])
                expected.append((c, gap[0], gap[-1], len(gap), prices[c, before], prices[c, after]))
                gap = []
    assert len(expected) > 20
    assert rows(price_gaps(spark.createDataFrame([(*k, v) for k, v in prices.items()], PRICES)), "company_id", "gap_start") == expected


def test_trend_turns_equal_a_walk_through_the_prices(spark, prices):
    expected = []
    for c in range(7):
        series, state = sorted((d, p) for (k, d), p in prices.items() if k == c), None
        for i in range(7, len(series)):
            short, long = (round(statistics.fmean(p for _, p in series[i + 1 - n : i + 1]), 6) for n in (3, 8))
            new = "rising" if short > long else "falling" if short < long else state
            if state and new != state:
                expected.append((c, series[i][0], new, series[i][1], short, long))
            state = new
    found = rows(price_trends(spark.createDataFrame([(*k, v) for k, v in prices.items()], PRICES), 3, 8), "company_id", "price_date")
    assert len(expected) > 10 and [r[:4] for r in found] == [r[:4] for r in expected]
    assert [x for r in found for x in r[4:]] == pytest.approx([x for r in expected for x in r[4:]])


def test_versions_start_where_figures_change(spark):
    dim = spark.createDataFrame([(1, "AAAAAAA")], "company_id long, ticker string")
    at = lambda hour: dt.datetime(2020, 1, 2, hour)
    row = lambda n, close, hour, ticker="AAAAAAA", day="2020-01-02": ("f", n, ticker, day, None, "9", "1", close, "5", "", at(hour))
    feed = spark.createDataFrame(
        [row(9, "5", 1), row(2, "5.0", 2), row(3, "6", 3), row(3, "6", 3), row(4, "-6", 4), row(5, "5", 5), row(6, "x", 6), row(7, "7", 7, "NOBODYX"), row(8, "8", 8, day="soon")],
        "source_file string, row_num long, ticker string, trade_date string, open string, high string, low string, close string, volume string, adj_close string, received_at timestamp")
    found = price_versions(feed, dim).select("version", "open_price", "close_price", "valid_from", "valid_to")
    assert rows(found, "version") == [(1, None, 5.0, at(1), at(3)), (2, None, 6.0, at(3), at(5)), (3, None, 5.0, at(5), None)]


def test_rank_and_median_within_groups(spark):
    rng = random.Random(6)
    data = [(i, rng.choice("abc"), float(rng.randint(-4, 4))) for i in range(80)] + [(80, "alone", 3.0)]
    groups = defaultdict(list)
    for _, g, x in data:
        groups[g].append(x)
    found = screens.with_rank(spark.createDataFrame(data, "id long, g string, x double"), ["g"], "x", "place")
    assert rows(found, "id") == [(i, g, x, 1 + sum(y > x for y in groups[g]), len(groups[g]), statistics.median(groups[g])) for i, g, x in data]


def test_cash_flow_strength_and_yields(spark):
    pl = spark.createDataFrame([(1, 2019, 10.0, 100.0, 5.0, 2.0, 4.0, 50.0), (1, 2020, 30.0, 100.0, 6.0, 3.0, -1.0, 50.0), (1, 2022, None, None, None, None, None, None)],
                               "company_id long, year int, net_profit double, sales double, opm_percent double, depreciation double, eps double, dividend_payout double")
    bs = spark.createDataFrame([(1, 2019, 100.0, 50.0, 10.0, 60.0, 5.0), (1, 2020, 200.0, 50.0, 10.0, 70.0, 5.00005), (1, 2021, 0.0, 1.0, 1.0, 1.0, 1.0)],
                               "company_id long, year int, total_assets double, borrowings double, equity_capital double, fixed_assets double, cwip double")
    cf = spark.createDataFrame([(1, 2019, 9.0), (1, 2020, 20.0)], "company_id long, year int, cash_from_operating double")
    analysis = spark.createDataFrame([(1, 2020, 1.5)], "company_id long, year int, current_ratio double")
    assert rows(screens.free_cash_flow(cf, bs, pl), "year") == [(1, 2020, 20.0, pytest.approx(13.0001, abs=1.1e-4), pytest.approx(6.9999, abs=1.1e-4), 1)]
    assert rows(screens.financial_strength(pl, bs, cf, analysis), "year") == [
        (1, 2019, True, True, False, None, None, None, None, None, None, 2, 3),
        (1, 2020, True, True, False, True, True, None, True, True, False, 6, 8), (1, 2022, *[None] * 9, 0, 0)]
    ratios = spark.createDataFrame([(1, 2019, 2.0, 2.0), (1, 2020, 2.0, None), (2, 2020, 3.0, 1.0)], "company_id long, year int, dividend_yield double, earnings_yield double")
    prices = spark.createDataFrame([(1, dt.date(2019, 3, 30), 7.0), (1, dt.date(2019, 3, 31), 8.0), (1, dt.date(2019, 4, 1), 10.0)], PRICES)
    assert rows(screens.yield_comparison(ratios, pl, prices), "company_id", "year") == [
        (1, 2019, 2.0, 2.0, True, 8.0, 50.0, 25.0), (1, 2020, 2.0, None, None, 10.0, -10.0, None), (2, 2020, 3.0, 1.0, False, None, None, None)]


def test_missing_companies_and_unreadable_cells(spark):
    place = "source_file string, row_num long, ticker string"
    sectors = spark.createDataFrame([(1, "Cement")], "sector_id long, sector_name string")
    master = spark.createDataFrame([
        ("m", 2, "GOOD", "Good", "Cement", "5 Cr", "I1"), ("m", 3, "CODE", "Code", "Cement", "n/a", "I1"), ("m", 4, "NONAME", " ", "Cement", "?", None),
        ("m", 5, "LATE", None, "Cement", "5", None), ("m", 6, "late.NS", "Late", "Nowhere", "5", None), ("m", 7, "MINUS", "Minus", "Cement", "(5)", None)],
        f"{place}, company_name string, sector string, market_cap string, isin string").selectExpr("*", "'ftp://x.example' website", "'2020-02-30' listing_date")
    statement = spark.createDataFrame([("s", 2, "GOOD", "Sales", "abc", "-"), ("s", 3, "code", "Notes", "abc", "1"), ("s", 4, "NEW", "OPM %", "5%", "five %")],
                                      f"{place}, line_item string, fy15 string, fy16 string")
    feed = spark.createDataFrame([("f", 2, "NEW", "2020-01-01", "1", "1_000")] * 2, f"{place}, trade_date string, close string, volume string")
    ratios = spark.createDataFrame([("r", 2, "MINUS", "2020", "-5"), ("r", 3, None, "20x0", "nil ")], f"{place}, year string, pe_ratio string")
    sheets = {"company_master": master, "pl_sheet": statement, "price_feed": feed, "ratio_sheet": ratios}
    staged = L.stage_companies(master, sectors).written()
    assert rows(load_faults.missing_companies(sheets, staged.accepted, staged), "ticker") == [
        ("CODE", "code_taken", 1, 0, 0), ("LATE", "no_sector", 0, 0, 0), ("MINUS", "negative_market_cap", 0, 0, 1), ("NEW", "not_listed", 1, 1, 0),
        ("NONAME", "no_name", 0, 0, 0)]
    found = rows(load_faults.unreadable_cells(sheets), "source_file", "row_num", "column_name")
    assert [r[2:] for r in found if r[0] != "company_master"] == [(2, "volume", "1_000"), (3, "year", "20x0"), (2, "fy15", "abc"), (4, "fy16", "five %")]
    assert [r[2:] for r in found if r[3] == "market_cap"] == [(4, "market_cap", "?")]
    assert sum(r[3] == "website" for r in found) == sum(r[3] == "listing_date" for r in found) == 6
