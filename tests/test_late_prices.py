"""Late price corrections merged into stored prices, on small tables made up for these tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from balancebook.plans import loads as L
from balancebook.plans.maintenance import merge_price_batch
from balancebook.schema import STOCK_PRICES

OLD = dt.datetime(2020, 1, 1)
FEED = "source_file string, row_num long, ticker string, trade_date string, open string, high string, low string, close string, volume string, adj_close string"


def test_corrections_replace_and_insert_but_never_break_a_rule(spark, tmp_path):
    stored = STOCK_PRICES.spark_schema(stored=True)
    prices = dict.fromkeys(["open_price", "high_price", "low_price", "close_price", "adjusted_close"], 5.0) | {"volume": 7}
    base = spark.createDataFrame([
        tuple((prices | {"id": i, "company_id": 1, "price_date": dt.date(2020, 1, i), "created_at": OLD, "updated_at": OLD}).get(c) for c in stored.names)
        for i in (1, 2, 3)], stored)
    dim = spark.createDataFrame([(1, "AAAAAAA"), (2, "BBBBBBB")], "company_id long, ticker string")
    feed = spark.createDataFrame([
        ("late", 2, "AAAAAAA", "2020-01-02", None, "9", "8", "8.5", "1", None),
        ("late", 3, "AAAAAAA", "2020-01-02", "1", "1", "1", "1", "1", "1"),
        ("late", 4, "AAAAAAA", "2020-01-03", "5", "5", "5", "-4", "1", "5"),
        ("late", 5, "BBBBBBB", "2020-01-02", "6", "6", "6", "6", "1", "6"),
        ("late", 6, "NOBODYX", "2020-01-02", "6", "6", "6", "6", "1", "6")], FEED)
    merged, audit = merge_price_batch(spark, base, L.stage_prices(feed, dim).written(), str(tmp_path))
    assert merged.columns == stored.names
    found = [tuple(r) for r in merged.select("id", "company_id", F.dayofmonth("price_date"), "open_price", "close_price", "volume",
                                             F.col("updated_at") > F.lit(OLD), F.col("created_at") > F.lit(OLD)).orderBy("id").collect()]
    assert found == [(1, 1, 1, 5.0, 5.0, 7, False, False), (2, 1, 2, None, 8.5, 1, True, False), (3, 1, 3, 5.0, 5.0, 7, False, False),
                     (4, 2, 2, 6.0, 6.0, 1, True, True)]
    assert (audit["rows_inserted"], audit["rows_updated"], audit["rows_failed"], audit["status"]) == (1, 1, 1, "PARTIAL")
