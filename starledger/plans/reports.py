"""Profiles and reports over the fact and dimension tables.

Every report is one aggregate plan: partial aggregation runs before the
shuffle, so a hot region, product or customer costs one row per partition on
the wire.  Totals that must equal the sum of groups come from the group rows
themselves or from a grouping set of the same aggregate, never a second scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.measures import (
    gross_sales_sum,
    line_gross,
    margin_pct,
    money_sum,
    profit_sum,
    round_half_up,
)
from starledger.functions.text import collation_key
from starledger.operators.ranking import top_k, top_k_per_group
from starledger.plans.model import join_products
from starledger.schema import TOTAL

def _fact_gross():
    return gross_sales_sum("quantity", "unit_price")


def _fact_profit():
    return profit_sum("quantity", "unit_price", "cost_price")


def transaction_profile(facts: DataFrame) -> DataFrame:
    """One row: TotalRows, EarliestDate, LatestDate and exact distinct counts.

    Distinct counts compare values exactly; the empty string is a value.
    """
    return facts.agg(
        F.count(F.lit(1)).alias("TotalRows"),
        F.min("sale_date").alias("EarliestDate"),
        F.max("sale_date").alias("LatestDate"),
        F.count_distinct("region").alias("Regions"),
        F.count_distinct("sales_channel").alias("Channels"),
        F.count_distinct("product_id").alias("Products"),
        F.count_distinct("customer_id").alias("Customers"),
    )


def product_profile(products: DataFrame) -> DataFrame:
    """One row: TotalProducts, Categories, Subcategories, MinCost, MaxCost."""
    return products.agg(
        F.count(F.lit(1)).alias("TotalProducts"),
        F.count_distinct("product_category").alias("Categories"),
        F.count_distinct("product_subcategory").alias("Subcategories"),
        F.min("cost_price").alias("MinCost"),
        F.max("cost_price").alias("MaxCost"),
    )


def category_costs(products: DataFrame) -> DataFrame:
    """Product count and cost range per exact category, NULL category first."""
    return (
        products.groupBy(F.col("product_category").alias("ProductCategory"))
        .agg(
            F.count(F.lit(1)).alias("Products"),
            F.min("cost_price").alias("MinCost"),
            F.max("cost_price").alias("MaxCost"),
        )
        .orderBy(F.col("ProductCategory").asc_nulls_first())
    )


def customer_profile(customers: DataFrame) -> DataFrame:
    """One row: TotalCustomers, Segments, Countries."""
    return customers.agg(
        F.count(F.lit(1)).alias("TotalCustomers"),
        F.count_distinct("customer_segment").alias("Segments"),
        F.count_distinct("country").alias("Countries"),
    )


def sorted_distinct_list(col: str, sep: str):
    """Distinct non-NULL values sorted by code point, joined by ``sep``; NULL when none."""
    return F.expr(f"listagg(DISTINCT `{col}`, '{sep}') WITHIN GROUP (ORDER BY `{col}`)")


def segment_countries(customers: DataFrame) -> DataFrame:
    """Per exact segment: customer rows and the sorted, comma-joined list of countries."""
    return (
        customers.groupBy(F.col("customer_segment").alias("CustomerSegment"))
        .agg(F.count(F.lit(1)).alias("Customers"), sorted_distinct_list("country", ", ").alias("Countries"))
        .orderBy(F.col("CustomerSegment").asc_nulls_first())
    )


def _region_totals(joined: DataFrame) -> DataFrame:
    return joined.groupBy(F.col("region").alias("Region")).agg(
        _fact_profit().alias("Profit"),
        _fact_gross().alias("GrossSales"),
        F.count(F.lit(1)).alias("Transactions"),
    )


def region_profit_report(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Regions by profit descending, closed by a ``GRAND TOTAL`` row.

    The total row is summed from the region rows, so regions add up to it
    exactly and it exists even on empty input (NULL sums, 0 transactions).
    Money is rounded to 2 places and margin to 1, half away from zero.
    """
    regions = _region_totals(join_products(facts, products))
    total = regions.agg(
        F.lit("GRAND TOTAL").alias("Region"),
        F.sum("Profit").cast(TOTAL).alias("Profit"),
        F.sum("GrossSales").cast(TOTAL).alias("GrossSales"),
        F.coalesce(F.sum("Transactions"), F.lit(0)).cast("bigint").alias("Transactions"),
    )
    rows = regions.withColumn("__is_total", F.lit(False)).unionByName(total.withColumn("__is_total", F.lit(True)))
    return rows.orderBy("__is_total", F.col("Profit").desc_nulls_last()).select(
        "Region",
        round_half_up("Profit", 2).cast(TOTAL).alias("Profit"),
        round_half_up("GrossSales", 2).cast(TOTAL).alias("GrossSales"),
        round_half_up(margin_pct("Profit", "GrossSales"), 1).alias("MarginPct"),
        "Transactions",
    )


def region_profit_rollup(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Profit per exact region (IsTotal false) plus one total row (Region NULL, IsTotal true).

    The total adds up the regions' sums, and is there for an empty fact table too.
    """
    regions = join_products(facts, products).groupBy("region").agg(_fact_profit().alias("Profit"))
    total = regions.agg(F.sum("Profit").cast(TOTAL).alias("Profit")).select(F.lit(None).cast("string").alias("region"), "Profit")
    rows = regions.withColumn("IsTotal", F.lit(False)).unionByName(total.withColumn("IsTotal", F.lit(True)))
    return rows.select(
        F.col("region").alias("Region"),
        "IsTotal",
        round_half_up("Profit", 2).cast(TOTAL).alias("Profit"),
    )


def top_products(facts: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling (product id, name, category) groups, on the fact's own product id.

    Orphans keep their ids with a NULL name.  Ties break on ProductID, then
    ProductName, then ProductCategory ascending with NULL first; never more
    than k rows.
    """
    joined = join_products(facts, products)
    groups = joined.groupBy(
        F.col("product_id").alias("ProductID"),
        F.col("product_name").alias("ProductName"),
        F.col("product_category").alias("ProductCategory"),
    ).agg(_fact_gross().alias("GrossSales"), _fact_profit().alias("Profit"))
    order = [
        F.col("GrossSales").desc_nulls_last(),
        F.col("ProductID").asc_nulls_first(),
        F.col("ProductName").asc_nulls_first(),
        F.col("ProductCategory").asc_nulls_first(),
    ]
    best = top_k(groups, k, order)
    return best.select(
        "ProductID",
        "ProductName",
        "ProductCategory",
        round_half_up("GrossSales", 2).cast(TOTAL).alias("GrossSales"),
        round_half_up("Profit", 2).cast(TOTAL).alias("Profit"),
        round_half_up(margin_pct("Profit", "GrossSales"), 1).alias("MarginPct"),
    )


def top_products_by_region(facts: DataFrame, k: int = 5) -> DataFrame:
    """Per exact region, the k products with the most gross sales (ties by product id)."""
    groups = facts.groupBy(F.col("region").alias("Region"), F.col("product_id").alias("ProductID")).agg(
        _fact_gross().alias("GrossSales")
    )
    ranked = top_k_per_group(
        groups, k, ["Region"], [F.col("GrossSales").desc_nulls_last(), F.col("ProductID").asc()], "RankInRegion"
    )
    return ranked.select("Region", "RankInRegion", "ProductID", "GrossSales")


def customer_sales_ranking(facts: DataFrame, products: DataFrame, k: int = 100) -> DataFrame:
    """The top k customers by gross sales (ties by customer id) with profit, margin and transactions."""
    joined = join_products(facts, products)
    groups = joined.groupBy(F.col("customer_id").alias("CustomerID")).agg(
        _fact_gross().alias("GrossSales"),
        _fact_profit().alias("Profit"),
        F.count_distinct("transaction_id").alias("Transactions"),
    )
    order = [F.col("GrossSales").desc_nulls_last(), F.col("CustomerID").asc_nulls_first()]
    best = top_k(groups, k, order, rank_col="Rank")
    return best.select(
        F.col("Rank").cast("int").alias("Rank"),
        "CustomerID",
        "GrossSales",
        "Profit",
        margin_pct("Profit", "GrossSales").alias("MarginPct"),
        "Transactions",
    )


def collated_region_sales(facts: DataFrame) -> DataFrame:
    """Gross sales per class of region names equal ignoring case, accents and trailing spaces.

    Each class is shown by its smallest member in code-point order.  Rows are
    first summed per exact region value (a hash aggregate with partial
    aggregation), so the collation key is computed, and the sort-based
    collated grouping runs, only over the few distinct spellings.
    """
    exact = facts.groupBy("region").agg(
        money_sum(line_gross("quantity", "unit_price")).alias("GrossSales"),
        F.count(F.lit(1)).alias("Transactions"),
    )
    return exact.groupBy(collation_key("region").alias("__class")).agg(
        F.min("region").alias("Region"),
        F.sum("GrossSales").cast(TOTAL).alias("GrossSales"),
        F.sum("Transactions").alias("Transactions"),
    ).drop("__class")


def late_arrival_profile(facts: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per sale month: rows, rows loaded more than ``late_after_days`` late, the longest delay, the late share.

    The delay is the UTC calendar date of loaded_at minus sale_date, computed
    from epoch microseconds so it does not depend on the session time zone.
    """
    load_date = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)).cast("int"))
    delay = F.datediff(load_date, F.col("sale_date"))
    per_month = facts.groupBy(F.trunc("sale_date", "month").alias("Period")).agg(
        F.count(F.lit(1)).alias("Rows"),
        F.count(F.when(delay > late_after_days, 1)).alias("LateRows"),
        F.max(delay).alias("MaxDelayDays"),
    )
    return per_month.withColumn("LateShare", F.col("LateRows").cast("double") / F.col("Rows").cast("double"))
