"""Prices stored by month: a batch rewrites its own months only, and may be stopped and tried again at any point."""

import datetime as dt
import os

from balancebook.streaming.price_ingest import replace_months, start_price_stream

SCHEMA = ("source_file string, row_num long, company_id long, price_date date, open_price double, high_price double, low_price double, "
          "close_price double, volume long, adjusted_close double")


def rows(spark, *prices):
    return spark.createDataFrame([(file, n, 1, dt.date.fromisoformat(day), None, None, None, close, None, None) for file, n, day, close in prices], SCHEMA)


def stored(spark, table):
    return {str(row.price_date): row.close_price for row in spark.read.parquet(table).collect()}


def files(table, month):
    return set(os.listdir(f"{table}/month={month}"))


def test_only_touched_months_are_rewritten(spark, tmp_path):
    table = f"{tmp_path}/prices"
    replace_months(spark, table, rows(spark, ("b", 2, "2024-01-30", 1.0), ("b", 3, "2024-02-01", 2.0)), f"{tmp_path}/p0")
    january, february = files(table, 202401), files(table, 202402)
    late = rows(spark, ("c", 2, "2024-02-01", 9.0), ("a", 2, "2024-02-02", 3.0), ("a", 3, "2024-02-01", 4.0))
    replace_months(spark, table, late, f"{tmp_path}/p1")
    # The row of the earlier file wins although it came later.
    assert stored(spark, table) == {"2024-01-30": 1.0, "2024-02-01": 4.0, "2024-02-02": 3.0}
    assert files(table, 202401) == january and not files(table, 202402) & {f for f in february if f.startswith("part")}

    # A stop between removing old months and moving new ones: trying again puts the pending months in place.
    os.rename(f"{table}/month=202402", f"{tmp_path}/lost")
    replace_months(spark, table, late, f"{tmp_path}/p1")
    assert stored(spark, table) == {"2024-01-30": 1.0, "2024-02-01": 4.0, "2024-02-02": 3.0}
    replace_months(spark, table, rows(spark), f"{tmp_path}/p2")
    assert len(stored(spark, table)) == 3


def test_many_small_files_are_one_batch_and_large_ones_several(spark, tmp_path):
    feed = ("source_file string, row_num long, ticker string, trade_date string, open string, high string, low string, close string, "
            "volume string, adj_close string")
    made_up = [(f"f{i:02d}", 2, "ABC", f"2024-01-{i + 1:02d}", "1", "1", "1", str(i + 1), "5", "1") for i in range(20)]
    spark.createDataFrame(made_up, feed).repartition(20, "source_file").write.option("maxRecordsPerFile", 1).parquet(f"{tmp_path}/landing")
    companies = spark.createDataFrame([("ABC", 1)], "ticker string, company_id long")

    def run(name, **limit):
        query = start_price_stream(spark, f"{tmp_path}/landing", feed, companies, f"{tmp_path}/{name}", f"{tmp_path}/{name}-progress", **limit)
        query.awaitTermination()
        assert stored(spark, f"{tmp_path}/{name}/_prices_by_month") == {f"2024-01-{i + 1:02d}": i + 1.0 for i in range(20)}
        return sum(p["numInputRows"] > 0 for p in query.recentProgress)

    size = sum(f.stat().st_size for f in (tmp_path / "landing").glob("*.parquet"))
    assert run("whole") == 1
    assert run("parts", max_bytes_per_trigger=size // 2) in (2, 3)
