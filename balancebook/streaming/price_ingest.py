"""Exactly-once streaming ingest of price-feed files into ``stock_prices``.

Files are read as a stream with a declared schema, and each micro-batch is typed
and resolved exactly like the batch load.  The table is stored by month: a batch
rewrites the months it holds prices of and reads no others.  Per company and day
the first row in source order stays, whatever the arrival order, so a late correction never
replaces the original and a file delivered twice changes nothing.

A batch first writes the new months beside the table, then puts them in place.  A
batch that runs again after a stop finds them there, or else merges its rows once
more, which changes nothing: with the stream checkpoint this makes the sink
exactly-once.  Rows that break a rule are stored too; ``compact``
writes the table and the quarantine, each rejected row once, as a snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans import loads as L
from ..schema import SOURCE_ORDER, STOCK_PRICES
from ..session import checkpoint_df, path_exists, release

PRICES = "_prices_by_month"
DROPPED = "_dropped"


def _batch_writer(table_dir: str, company_dim: DataFrame):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        reason = (
            F.when(F.col("company_id").isNull(), F.lit("unknown company"))
            .when(F.col("price_date").isNull(), F.lit("missing price_date"))
            .when(F.col("close_price").isNull(), F.lit("missing close_price"))
        )
        typed = checkpoint_df(L.clean_prices(batch, company_dim).withColumn("drop_reason", reason))
        # Batch ids start anew with another stream checkpoint; the query's id doesn't.
        batch_name = f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
        typed.where("drop_reason is not null").select(*SOURCE_ORDER, "ticker", "drop_reason") \
            .write.mode("overwrite").parquet(f"{table_dir}/{DROPPED}/batch={batch_name}")
        replace_months(spark, f"{table_dir}/{PRICES}", typed.where("drop_reason is null"), f"{table_dir}/_pending/{batch_name}")
        release(typed)
    return write


def replace_months(spark: SparkSession, table: str, rows: DataFrame, pending: str) -> None:
    """Merge typed price rows into the months of ``table`` that they belong to.

    ``pending`` names a place for the new months, the same whenever this merge is tried again.
    """
    if not path_exists(spark, f"{pending}/_SUCCESS"):
        month = (F.year("price_date") * 100 + F.month("price_date")).alias("month")
        columns = [*SOURCE_ORDER, *STOCK_PRICES.names]
        merged = rows.select(*columns)
        if path_exists(spark, table):
            touched = [row.month for row in rows.select(month).distinct().collect()]
            merged = merged.unionByName(spark.read.parquet(table).where(F.col("month").isin(touched)).select(*columns))
        L.first_prices(merged).select(*columns, month).write.mode("overwrite").parquet(pending)
    new = spark.read.parquet(pending)
    if not new.isEmpty():
        (new.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month").parquet(table))


def start_price_stream(spark: SparkSession, landing_dir: str, schema, company_dim: DataFrame, table_dir: str,
                       checkpoint_dir: str, file_format: str = "parquet", max_bytes_per_trigger: int = 1 << 30,
                       available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once every arrived file is processed.

    A batch takes files up to a total size, however many they are: each batch has fixed costs, and small files would
    otherwise make many of them.
    """
    stream = (spark.readStream.format(file_format).schema(schema)
              .option("maxBytesPerTrigger", max_bytes_per_trigger).load(landing_dir))
    writer = (stream.writeStream.foreachBatch(_batch_writer(table_dir, company_dim))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stored_staged(spark: SparkSession, table_dir: str) -> L.Staged:
    """The stream's table as a staged load, rules tagged."""
    prices = spark.read.parquet(f"{table_dir}/{PRICES}").select(*SOURCE_ORDER, *STOCK_PRICES.names)
    rows = L.gate(prices, STOCK_PRICES, SOURCE_ORDER)
    return L.Staged(STOCK_PRICES, rows, spark.read.parquet(f"{table_dir}/{DROPPED}"), prices, ["company_id", "price_date"])


def stored_prices(spark: SparkSession, table_dir: str) -> DataFrame:
    return stored_staged(spark, table_dir).accepted


def compact(spark: SparkSession, table_dir: str, snapshot_dir: str) -> DataFrame:
    """Write the current table and its quarantine (each rejected key once) as a snapshot."""
    staged = stored_staged(spark, table_dir)
    staged.accepted.write.mode("overwrite").parquet(f"{snapshot_dir}/stock_prices")
    staged.quarantined.write.mode("overwrite").parquet(f"{snapshot_dir}/_quarantine/stock_prices")
    return spark.read.parquet(f"{snapshot_dir}/stock_prices")
