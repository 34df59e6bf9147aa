"""Which products customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASKET = ["customer_id", "sale_date"]


def products_bought_together(facts: DataFrame) -> DataFrame:
    """Pairs of products that share a basket, with how much more often than by chance (``Lift``).

    A basket is what one customer bought on one day; rows without a positive
    quantity are no purchase.  Repeats are removed before products are paired,
    by a shuffle on basket and product, so a customer with very many rows is
    spread over all tasks.  The pairing joins on the basket, where adaptive
    execution can split a large one, and pairs are counted before they travel.
    """
    bought = facts.where("quantity > 0").select(*BASKET, "product_id").distinct()
    sold = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    baskets = bought.select(*BASKET).distinct().agg(F.count(F.lit(1)))

    a, b = (bought.withColumnRenamed("product_id", name) for name in ("ProductA", "ProductB"))
    pairs = a.join(b, BASKET).where("ProductA < ProductB").groupBy("ProductA", "ProductB").agg(F.count(F.lit(1)).alias("Baskets"))
    for name in ("A", "B"):
        pairs = pairs.join(sold.select(F.col("product_id").alias(f"Product{name}"), F.col("n").alias(f"Baskets{name}")), f"Product{name}")
    by_chance = F.col("BasketsA").cast("double") * F.col("BasketsB")
    lift = F.col("Baskets").cast("double") * baskets.scalar() / by_chance
    return pairs.select("ProductA", "ProductB", "Baskets", "BasketsA", "BasketsB", lift.alias("Lift"))
