"""Reshape operators, table contracts and maintenance jobs against brute-force expectations."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from balancebook.operators import contracts as K
from balancebook.operators import reshape as R
from balancebook.operators.ordering import accept_unique_in_order, first_per_key, number_in_order
from balancebook.plans import jobs, loads
from balancebook.plans.raw import RawLoads
from balancebook.schema import PL_LABELS


def _pd(folder, name):
    df = pd.read_parquet(f"{folder}/{name}.parquet")
    return df.astype(object).where(df.notna(), None)


def test_rename_headers_exact_and_case_sensitive(spark, sf001):
    got = {(r.source_file, r.row_num): r.target for r in jobs.rename_headers(spark, sf001).collect()}
    for r in _pd(sf001, "pl_sheet").itertuples():
        assert got[(r.source_file, r.row_num)] == PL_LABELS.get(r.line_item)


def test_unpivot_keeps_every_cell(spark, odd):
    got = jobs.unpivot_years(spark, odd).toPandas()
    sheet = _pd(odd, "pl_sheet")
    assert len(got) == 10 * len(sheet)
    assert sorted(got.year.unique()) == list(range(2015, 2025))
    cell = {(r.source_file, r.row_num): r for r in sheet.itertuples()}
    for r in got.sample(300, random_state=1).itertuples():
        assert r.value == getattr(cell[(r.source_file, r.row_num)], f"fy{r.year % 100:02d}")


def test_unpivot_without_year_columns_raises(spark):
    df = spark.createDataFrame([("a", "1")], "ticker string, ttm string")
    with pytest.raises(ValueError, match="No year columns"):
        R.unpivot_years(df, ["ticker"])


def test_drop_incomplete_counts_add_up(spark, odd, shared_loads):
    kept, dropped = jobs.drop_incomplete_prices(spark, odd)
    assert kept.count() + dropped.first().dropped_rows == len(_pd(odd, "price_feed"))
    assert kept.where("company_id IS NULL OR price_date IS NULL OR close_price IS NULL").count() == 0


def test_project_to_schema(spark, sf001):
    df = jobs.project_to_schema(spark, sf001)
    assert df.columns[:3] == ["id", "company_id", "year"] and df.columns[-2:] == ["created_at", "updated_at"]
    assert df.where("id IS NOT NULL OR company_id IS NOT NULL").count() == 0
    assert dict(df.dtypes)["year"] == "string" and dict(df.dtypes)["created_at"] == "timestamp"


def test_number_in_order_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k"))
    got = number_in_order(df, ["k"], out="n", start=10, partitions=7).collect()
    assert sorted((r.k, r.n) for r in got) == [(k, k + 11) for k in range(5000)]


def test_first_per_key_with_null_keys(spark):
    df = spark.createDataFrame([("b", 2, None, "x"), ("a", 5, None, "y"), ("a", 1, "k", "z"), ("a", 9, "k", "w")],
                               "source_file string, row_num long, key string, v string")
    got = {r.key: r.v for r in first_per_key(df, ["key"]).collect()}
    assert got == {None: "y", "k": "z"}


def test_unique_in_order_rejected_rows_do_not_block(spark):
    # Row 2 loses on isin to row 1, so row 3 keeps bse code Y; row 4 loses to row 3.
    df = spark.createDataFrame([(1, "A", "X"), (2, "A", "Y"), (3, "B", "Y"), (4, "C", "Y"), (5, None, None)],
                               "row_num long, isin string, bse string")
    out = accept_unique_in_order(df, [["isin"], ["bse"]], ["row_num"], F.lit(True), "why")
    got = {r.row_num: r.why for r in out.collect()}
    assert got == {1: [], 2: ["isin_unique"], 3: [], 4: ["bse_unique"], 5: []}


def test_enforce_unique_within_batch_and_against_stored(spark):
    df = spark.createDataFrame([("f", 2, "u1"), ("f", 3, "u1"), ("f", 4, None), ("f", 5, None), ("g", 1, "u2")],
                               "source_file string, row_num long, url string")
    acc, rej = K.enforce_unique(df, ["url"], ["source_file", "row_num"])
    assert sorted(r.row_num for r in rej.collect()) == [3]
    acc2, rej2 = K.enforce_unique(df, ["url"], ["source_file", "row_num"], stored=acc)
    assert sorted(r.row_num for r in rej2.collect()) == [1, 2, 3]
    assert acc2.count() == 2


def last_figures(spark, folder):
    """The P&L figures that the last row of each label gives."""
    r = RawLoads(spark, folder)
    return loads.stage_profitloss(r.sheet("pl_sheet"), r.company_dim, enforce=False, pick="last").unchecked


def test_upsert_replaces_and_inserts(spark):
    base = spark.createDataFrame([(1, dt.date(2024, 1, 1), 10.0), (1, dt.date(2024, 1, 2), 11.0)],
                                 "company_id long, price_date date, close_price double")
    batch = spark.createDataFrame([(1, dt.date(2024, 1, 2), 12.0), (2, dt.date(2024, 1, 2), 5.0)],
                                  "company_id long, price_date date, close_price double")
    got = {(r.company_id, r.price_date): (r.close_price, r._action)
           for r in K.upsert(base, batch, ["company_id", "price_date"], ["close_price"]).collect()}
    assert got == {(1, dt.date(2024, 1, 1)): (10.0, "kept"), (1, dt.date(2024, 1, 2)): (12.0, "updated"),
                   (2, dt.date(2024, 1, 2)): (5.0, "inserted")}


def test_delete_restricted_refuses_a_sector_in_use(spark):
    sectors = spark.createDataFrame([(1, "Banking"), (2, "Cement")], "sector_id long, sector_name string")
    comps = spark.createDataFrame([(10, 1)], "company_id long, sector_id long")
    kept, refused = K.delete_restricted(sectors, sectors.where("sector_name = 'Banking'"), comps, "sector_id")
    assert kept.count() == 2 and refused.count() == 1
    kept, refused = K.delete_restricted(sectors, sectors.where("sector_name = 'Cement'"), comps, "sector_id")
    assert kept.count() == 1 and refused.count() == 0


def test_unique_in_order_independent_keys_and_no_repeats(spark):
    # Each row collides on at most one key: keys are decided independently.
    df = spark.createDataFrame([(1, "A", "X"), (2, "A", "Y"), (3, "B", "Z"), (4, "C", "Z"), (5, None, "W")],
                               "row_num long, isin string, bse string")
    out = accept_unique_in_order(df, [["isin"], ["bse"]], ["row_num"], F.col("row_num") != 5, "why")
    assert {r.row_num: r.why for r in out.collect()} == {1: [], 2: ["isin_unique"], 3: [], 4: ["bse_unique"], 5: []}
    clean = spark.createDataFrame([(1, "A", "X"), (2, "B", "Y")], "row_num long, isin string, bse string")
    out = accept_unique_in_order(clean, [["isin"], ["bse"]], ["row_num"], F.lit(True), "why")
    assert {r.row_num: r.why for r in out.collect()} == {1: [], 2: []}


def test_delete_cascade_leaves_no_child_of_a_deleted_company(spark):
    companies = spark.createDataFrame([(1, 5.0), (2, None), (3, None)], "company_id long, market_cap double")
    children = {"cashflow": spark.createDataFrame([(1, 2023), (2, 2023), (2, 2024)], "company_id long, year int"),
                "analysis": spark.createDataFrame([(3, 2023)], "company_id long, year int")}
    kept, rest = K.delete_cascade(companies, children, companies.where("market_cap is null"))
    assert [r.company_id for r in kept.collect()] == [1]
    assert {name: [tuple(r) for r in df.collect()] for name, df in rest.items()} == {"cashflow": [(1, 2023)], "analysis": []}
