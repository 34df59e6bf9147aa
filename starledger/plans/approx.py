"""Approximate profiles for very large fact tables.

* ``approx_transaction_profile`` replaces exact distinct counts (a shuffle of
  every distinct value) with mergeable HyperLogLog sketches: each task keeps a
  fixed-size sketch per column and only the sketches are merged.
* ``approx_top_products`` lists the products that carry a large share of gross
  sales, from one partial sum for each product and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# HyperLogLog sketch size (log2 of the number of registers): relative error
# about 0.8%, and exact (list mode) for small cardinalities.
SKETCH_LG_K = 14


def approx_distinct(col: str):
    """Sketched count of distinct non-NULL values of a string column.

    The sketch skips empty strings, which are values here, so every value is
    prefixed with one fixed character first (distinct values stay distinct).
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("v"), F.col(col)), SKETCH_LG_K))


def approx_transaction_profile(facts: DataFrame) -> DataFrame:
    """TotalRows and the date range exactly; distinct regions, channels, products and customers by sketch."""
    return facts.agg(
        F.count(F.lit(1)).alias("TotalRows"),
        F.min("sale_date").alias("EarliestDate"),
        F.max("sale_date").alias("LatestDate"),
        approx_distinct("region").alias("Regions"),
        approx_distinct("sales_channel").alias("Channels"),
        approx_distinct("product_id").alias("Products"),
        approx_distinct("customer_id").alias("Customers"),
    )


def approx_top_products(facts: DataFrame, report_share_pct: float = 1.0) -> DataFrame:
    """Products whose share of gross sales is at least ``report_share_pct``, with exact sums.

    Every task sends on one partial sum for each product it has met, so a hot
    product costs no more than another and the result needs no bound on its
    error.
    """
    sums = facts.groupBy(F.col("product_id").alias("ProductID")).agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("__gross"))
    total = F.sum("__gross").over(Window.partitionBy()).cast("double")
    share = F.lit(100.0) * F.col("__gross").cast("double") / F.nullif(total, F.lit(0.0))
    return (
        sums.select("ProductID", F.col("__gross").cast("double").alias("GrossSales"), share.alias("SharePct"))
        .where(F.col("SharePct") >= report_share_pct)
    )
