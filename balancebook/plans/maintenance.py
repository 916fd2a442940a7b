"""Maintenance jobs over stored tables: upserting late price corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.contracts import stored_max_id
from ..operators.joins import broadcast_if_small
from ..operators.ordering import number_within_groups
from ..schema import STOCK_PRICES
from ..session import checkpoint_df, new_run_dir, release
from . import loads as L
from .pipeline import audit_frame, audit_row, write_load
from .raw import RawLoads

LATE_SUFFIX = "_late.csv"


def merge_price_batch(spark: SparkSession, base: DataFrame, batch: L.Staged, snapshot_dir: str) -> tuple[DataFrame, dict]:
    """Upsert a staged batch of prices into the stored rows ``base`` and write a new snapshot with the same columns.

    Batch rows breaking a table rule are quarantined and leave the base row alone; accepted ones replace the
    measures of the base row with the same (company_id, price_date) or are inserted, with ids after the stored
    ones.  ``updated_at`` moves only for replaced or inserted rows.  A small batch is sent to the stored rows, which
    then stay where they are.  Returns the snapshot and its audit row.
    """
    keys = ["company_id", "price_date"]
    measures = [c for c in STOCK_PRICES.names if c not in keys]
    now = F.current_timestamp()
    late = broadcast_if_small(batch.accepted.select(*keys, F.struct(*measures).alias("late")))
    changed = F.col("late").isNotNull()
    kept = base.join(late, keys, "left").select(
        "id", *keys, *[F.when(changed, F.col(f"late.{m}")).otherwise(F.col(m)).alias(m) for m in measures],
        "created_at", F.when(changed, now).otherwise(F.col("updated_at")).alias("updated_at"), changed.alias("changed"))
    stored_keys = checkpoint_df(base.join(late, keys, "left_semi").select(*keys))
    new = number_within_groups(batch.accepted.join(broadcast_if_small(stored_keys), keys, "left_anti"), *keys, start=stored_max_id(base))
    new = new.withColumn("created_at", now).withColumn("updated_at", now)

    columns = STOCK_PRICES.spark_schema(stored=True).names
    updated, inserted = Observation(), Observation()
    snapshot = (kept.observe(updated, F.count_if("changed").alias("n")).select(*columns)
                .unionByName(new.observe(inserted, F.count("*").alias("n")).select(*columns)))
    snapshot.write.mode("overwrite").parquet(f"{snapshot_dir}/stock_prices")
    release(stored_keys)
    batch.quarantined.write.mode("overwrite").parquet(f"{snapshot_dir}/_quarantine/stock_prices")
    rejected = spark.read.parquet(f"{snapshot_dir}/_quarantine/stock_prices").count()
    n_updated, n_inserted = updated.get["n"], inserted.get["n"]
    row = audit_row("stock_prices", "late corrections", n_inserted + n_updated + rejected, n_inserted, rejected, updated=n_updated)
    return spark.read.parquet(f"{snapshot_dir}/stock_prices"), row


def merge_late_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prices loaded from the regular feed files, then the late-correction files upserted into them."""
    r = RawLoads(spark, source_dir)
    feed = r.sheet("price_feed")
    late = F.col("source_file").endswith(LATE_SUFFIX)
    run = new_run_dir(spark, "merge-prices")
    write_load(spark, L.stage_prices(feed.where(~late), r.company_dim), run, "regular files")
    batch = L.stage_prices(feed.where(late), r.company_dim).written()
    merged, row = merge_price_batch(spark, spark.read.parquet(f"{run}/stock_prices"), batch, f"{run}/v2")
    audit_frame(spark, [row]).write.mode("overwrite").parquet(f"{run}/v2/load_audit")
    return merged.select(*STOCK_PRICES.names)
