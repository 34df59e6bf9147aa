"""The sales model: line metrics, the star join and the wide sales table.

``sales_enriched`` is the table behind every dashboard panel: each fact row
joined (left outer, exact keys) to its product and customer, with calendar
columns and exact line metrics.  It is a lazy plan: panels that read it let
Catalyst prune the columns they do not need.  Spark keeps a left join even
when none of its columns is used, so reports that need no customer attribute
start from ``join_products`` instead of the wide table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.calendar import calendar_columns, period_start
from starledger.functions.measures import line_cost, line_gross, line_profit
from starledger.operators.joins import broadcast_if_small, left_join_dimension
from starledger.schema import COST_COLUMNS, TOTAL, WIDE_COLUMNS

PRODUCT_ATTRIBUTES = ["product_name", "product_category", "product_subcategory", "cost_price"]


def join_products(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Attach product attributes to each fact row, keeping unknown products.

    All fact columns are unchanged; product_name, product_category,
    product_subcategory and cost_price come from the matched catalog row.
    """
    prod = products.select(F.col("product_id").alias("__product_key"), *PRODUCT_ATTRIBUTES)
    joined = left_join_dimension(facts, prod, "product_id", "__product_key")
    return joined.select(*[facts[c] for c in facts.columns], *PRODUCT_ATTRIBUTES)


def line_metrics(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Per joined line: GrossSales, TotalCost and Profit in exact decimals.

    GrossSales = quantity * unit_price, TotalCost = (cost or 0) * quantity,
    Profit = (unit_price - (cost or 0)) * quantity, so GrossSales = Profit +
    TotalCost on every row.
    """
    j = join_products(facts, products)
    return j.select(
        "transaction_id",
        "product_id",
        "quantity",
        "unit_price",
        "cost_price",
        line_gross("quantity", "unit_price").cast(TOTAL).alias("GrossSales"),
        line_cost("quantity", "cost_price").cast(TOTAL).alias("TotalCost"),
        line_profit("quantity", "unit_price", "cost_price").cast(TOTAL).alias("Profit"),
    )


def _wide_facts(facts: DataFrame) -> DataFrame:
    """Fact columns under their wide-table names; the fact's own keys kept aside for the joins."""
    return facts.select(
        F.col("transaction_id").alias("TransactionID"),
        F.col("sale_date").alias("SaleDate"),
        F.col("region").alias("Region"),
        F.col("sales_channel").alias("SalesChannel"),
        F.col("quantity").alias("Quantity"),
        F.col("unit_price").alias("UnitPrice"),
        F.col("product_id").alias("__fact_product_id"),
        F.col("customer_id").alias("__fact_customer_id"),
    )


def _wide_products(products: DataFrame) -> DataFrame:
    return products.select(
        F.col("product_id").alias("ProductID"),
        F.col("product_name").alias("ProductName"),
        F.col("product_category").alias("ProductCategory"),
        F.col("product_subcategory").alias("ProductSubcategory"),
        F.col("cost_price").alias("CostPrice"),
    )


def star_join(facts: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Two left joins from the fact to its dimensions, keeping the fact's grain.

    Dimension columns are renamed to the wide table's names; the fact's own
    keys survive as ``__fact_product_id`` and ``__fact_customer_id``.
    """
    f, p = _wide_facts(facts), _wide_products(products)
    c = customers.select(
        F.col("customer_id").alias("CustomerID"),
        F.col("customer_name").alias("CustomerName"),
        F.col("customer_segment").alias("CustomerSegment"),
        F.col("city").alias("City"),
        F.col("country").alias("Country"),
    )
    j = left_join_dimension(f, p, "__fact_product_id", "ProductID")
    return left_join_dimension(j, c, "__fact_customer_id", "CustomerID")


def _derived_columns() -> dict:
    """Calendar columns and exact line metrics computed from the wide-table columns."""
    return {
        **calendar_columns("SaleDate"),
        "GrossSales": line_gross().cast(TOTAL),
        "TotalCost": line_cost().cast(TOTAL),
        "Profit": line_profit().cast(TOTAL),
    }


def sales_enriched(facts: DataFrame, products: DataFrame, customers: DataFrame, ordered: bool = False) -> DataFrame:
    """The 25-column wide sales table, one row per joined fact row.

    ProductID and CustomerID come from the dimensions, so orphans carry NULL
    ids there; every other fact column comes from the fact.  ``ordered`` adds
    a global sort by SaleDate, TransactionID (a range shuffle; leave it off
    unless a reader needs the order).
    """
    j = star_join(facts, products, customers)
    derived = _derived_columns()
    wide = j.withColumns(derived).select(*WIDE_COLUMNS)
    return wide.orderBy("SaleDate", "TransactionID") if ordered else wide


CUSTOMER_ATTRIBUTES = ["CustomerID", "CustomerName", "CustomerSegment", "City", "Country"]


def repeated_customer_keys(customers: DataFrame) -> DataFrame:
    """Customer ids held by more than one dimension row, with that row count (``__matches``)."""
    counts = customers.groupBy(F.col("customer_id").alias("__customer_key")).agg(F.count(F.lit(1)).alias("__matches"))
    return counts.where(F.col("__matches") > 1)


def sales_lines(facts: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """The wide table's rows without the customer attributes: same rows, same multiplicity.

    A customer matters to panels that do not show customer attributes only
    through how many dimension rows match a fact row.  Instead of joining the
    whole (large, growing) customer dimension, which shuffles every fact row,
    this joins only the ids held by several customer rows, broadcast behind a
    row-count check, and repeats each affected fact row once per match; an
    unmatched or singly matched row stays once.
    """
    j = left_join_dimension(_wide_facts(facts), _wide_products(products), "__fact_product_id", "ProductID")
    repeated = broadcast_if_small(repeated_customer_keys(customers))
    j = left_join_dimension(j, repeated, "__fact_customer_id", "__customer_key")
    copies = F.array_repeat(F.lit(True), F.coalesce(F.col("__matches"), F.lit(1)).cast("int"))
    j = j.withColumn("__copy", F.explode(copies))
    derived = _derived_columns()
    return j.withColumns(derived).select(*[c for c in WIDE_COLUMNS if c not in CUSTOMER_ATTRIBUTES])


def customer_sales(
    facts: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    keys: list[str] | tuple[str, ...] = (),
    line_filter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """GrossSales, Profit and Lines summed per customer row (and per ``keys``), for customer panels.

    Sums are linear, so summing the fact lines per customer id first and
    joining the sums to the customer dimension gives the same group totals as
    summing the wide rows: a customer id held by several dimension rows still
    counts once per match, and orphan lines land on NULL attributes.  The join
    then sees one row per customer (and key values) instead of one per fact
    line, and a hot customer is collapsed by the partial aggregate before any
    shuffle.  ``keys`` are wide-table columns that do not come from the
    customer (e.g. SaleYear, SaleQuarter, Region).  ``line_filter`` restricts
    the fact lines first, on any wide-table column that is not a customer
    attribute.
    """
    lines = sales_lines_by_customer(facts, products)
    if line_filter is not None:
        lines = line_filter(lines)
    summed = lines.groupBy("__fact_customer_id", *keys).agg(
        F.sum("GrossSales").cast(TOTAL).alias("GrossSales"),
        F.sum("Profit").cast(TOTAL).alias("Profit"),
        F.count(F.lit(1)).alias("Lines"),
    )
    c = customers.select(
        F.col("customer_id").alias("CustomerID"),
        F.col("customer_name").alias("CustomerName"),
        F.col("customer_segment").alias("CustomerSegment"),
        F.col("city").alias("City"),
        F.col("country").alias("Country"),
    )
    joined = left_join_dimension(summed, c, "__fact_customer_id", "CustomerID")
    return joined.select(*CUSTOMER_ATTRIBUTES, *keys, "GrossSales", "Profit", "Lines")


def sales_lines_by_customer(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Fact lines joined to products, with the fact's customer id and the non-customer wide columns."""
    j = left_join_dimension(_wide_facts(facts), _wide_products(products), "__fact_product_id", "ProductID")
    return j.withColumns(
        {**calendar_columns("SaleDate"), "GrossSales": line_gross().cast(TOTAL), "Profit": line_profit().cast(TOTAL)}
    )


def restricted_sales_view(wide: DataFrame) -> DataFrame:
    """The wide table without product cost or anything that reveals it.

    This is a published projection for readers who may not see cost, not an
    access-control mechanism by itself.
    """
    return wide.drop(*COST_COLUMNS)


def date_dimensions(facts: DataFrame) -> DataFrame:
    """transaction_id and sale_date with the six calendar columns, one row per fact row."""
    return facts.select("transaction_id", "sale_date").withColumns(calendar_columns("sale_date"))


def dynamic_date(facts: DataFrame, granularity: str | None) -> DataFrame:
    """transaction_id, sale_date and Period: sale_date truncated to the chosen unit."""
    return facts.select("transaction_id", "sale_date", period_start("sale_date", granularity).alias("Period"))
