"""Streaming aggregates over the fact table as new fact files land.

The fact stream is a folder of Parquet files read with the fact schema.  Each
job is a Structured Streaming aggregate whose state holds one row per group
(sale day, region and channel, or load day), so late rows simply update their
own group: there is no watermark because no row may be dropped for lateness,
and the state stays bounded by the number of groups, not the number of rows.

Progress lives in the checkpoint folder: the file source logs which files
each micro-batch read and the state store keeps the running sums, so a
restart neither loses nor double-counts rows.  Results are written with
``foreachBatch`` as a new published snapshot of the complete, current table
per micro-batch (see ``starledger.sources.writers.publish_snapshot``); a
replayed batch republishes the same rows, so the sink is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.measures import line_gross, line_profit, money_sum
from starledger.operators.joins import has_match_flag
from starledger.schema import TRANSACTION_FACTS
from starledger.sources import writers
from starledger.streaming.deliveries import ALL_FILE_AGES


def read_fact_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The fact table as a stream of Parquet files landing under ``source``."""
    # Every landed file counts, however old its timestamp.
    reader = spark.readStream.schema(TRANSACTION_FACTS).option("maxFileAge", ALL_FILE_AGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def daily_sales(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Per sale_date: GrossSales, Profit and joined Lines, maintained as rows arrive.

    The catalog is a fixed table joined left outer on the exact product id,
    so a row matching several catalog rows counts once per match.
    """
    prod = products.select(F.col("product_id").alias("__pid"), "cost_price")
    j = facts.join(prod, facts["product_id"] == prod["__pid"], "left")
    return j.groupBy("sale_date").agg(
        money_sum(line_gross("quantity", "unit_price")).alias("GrossSales"),
        money_sum(line_profit("quantity", "unit_price", "cost_price")).alias("Profit"),
        F.count(F.lit(1)).alias("Lines"),
    )


def region_channel_totals(facts: DataFrame) -> DataFrame:
    """Running GrossSales and Lines per exact (region, sales_channel)."""
    return facts.groupBy(F.col("region").alias("Region"), F.col("sales_channel").alias("SalesChannel")).agg(
        money_sum(line_gross("quantity", "unit_price")).alias("GrossSales"),
        F.count(F.lit(1)).alias("Lines"),
    )


def stored_keys(dim: DataFrame, key: str, target: str) -> DataFrame:
    """The dimension's distinct non-NULL keys, written once to ``target`` and read back.

    A stream-static join re-evaluates its static side on every micro-batch;
    joining against this stored one-column table costs a small scan per batch
    instead of an aggregate over the whole dimension.
    """
    dim.select(F.col(key)).where(F.col(key).isNotNull()).distinct().write.mode("overwrite").parquet(target)
    return dim.sparkSession.read.parquet(target)


def load_day_integrity(
    facts: DataFrame, products: DataFrame, customers: DataFrame, keys_folder: str | None = None
) -> DataFrame:
    """Per UTC load date: fact lines and how many have an unknown product or customer.

    With ``keys_folder`` the dimensions' keys are stored there once (see
    ``stored_keys``) and each micro-batch joins against the stored keys.
    """
    if keys_folder is not None:
        products = stored_keys(products, "product_id", f"{keys_folder}/product_keys")
        customers = stored_keys(customers, "customer_id", f"{keys_folder}/customer_keys")
    f = facts.select(
        F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)).cast("int")).alias("LoadDate"),
        "product_id",
        "customer_id",
    )
    f = has_match_flag(f, products, "product_id", "__has_product")
    f = has_match_flag(f, customers, "customer_id", "__has_customer")
    return f.groupBy("LoadDate").agg(
        F.count(F.lit(1)).alias("Lines"),
        F.count(F.when(~F.col("__has_product"), 1)).alias("OrphanProducts"),
        F.count(F.when(~F.col("__has_customer"), 1)).alias("OrphanCustomers"),
    )


def publish_each_batch(target: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink that publishes each complete result as the current snapshot."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        writers.publish_snapshot(batch, target)

    return sink


def run_aggregate(aggregate: DataFrame, checkpoint: str, target: str) -> None:
    """Process every file available now, then stop; call again after more files land."""
    query = (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(publish_each_batch(target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_result(spark: SparkSession, target: str) -> DataFrame:
    """The latest published result of a streaming aggregate."""
    return writers.read_snapshot(spark, target)
