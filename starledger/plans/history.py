"""Sales seen over time: costs as they were, sales as they were known, customers since their first purchase."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.calendar import utc_date, utc_midnight
from starledger.functions.measures import cost_or_zero, line_gross, money_sum, pct_of
from starledger.operators.latest import latest_per_key
from starledger.operators.versions import join_as_of, versions
from starledger.plans.warehouse import current_customers
from starledger.schema import CUSTOMER_COLUMNS, TOTAL
from starledger.sources import customer_json, delivery_csv

# A cost from the product catalog has always been valid: since before any sale.
ALWAYS = dt.date(1000, 1, 1)


def cost_versions(products: DataFrame, lines: DataFrame) -> DataFrame:
    """``product_id, cost_price, since, valid_to, cost_today``: each product's costs and the days they held.

    The catalog's cost, the lowest where an id repeats, holds until the first
    delivered line takes effect, on the UTC date it was received.  A product
    known only from deliveries starts without a cost.
    """
    changes = delivery_csv.check_lines(lines, delivery_csv.PRODUCT_FIELDS).where("valid")
    delivered = changes.select("product_id", "cost_price", utc_date("received_at").alias("since"), "received_at", "file_name", "line_no")
    known = products.select("product_id", "cost_price").unionByName(delivered.select("product_id", F.lit(None).cast("decimal(10,2)").alias("cost_price")))
    start = known.groupBy("product_id").agg(F.min("cost_price").alias("cost_price")).withColumn("since", F.lit(ALWAYS))
    every = start.unionByName(delivered, allowMissingColumns=True)
    dated = versions(every, "product_id", "since", ["received_at", "file_name", "line_no"])
    latest = F.first("cost_price").over(Window.partitionBy("product_id").orderBy(F.desc("since")))
    return dated.select("product_id", "cost_price", "since", "valid_to", latest.alias("cost_today"))


def profit_at_cost_in_force(facts: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Per quarter: profit at the cost on each sale date, profit at today's cost, and the difference.

    Sales are summed per product and day first, which is exact as a product has
    one cost on a day.  So the joins see at most one row for each product and
    day however many lines were sold, and a best-seller is no larger than any other.
    """
    daily = facts.groupBy("product_id", "sale_date").agg(
        money_sum(line_gross("quantity", "unit_price")).alias("gross"), F.sum("quantity").cast("decimal(20,0)").alias("units")
    )
    priced = join_as_of(daily, cost_versions(products, lines), "product_id", "sale_date", "since")

    def profit(cost: str):
        return F.sum(F.col("gross") - cost_or_zero(cost) * F.col("units")).cast(TOTAL)

    quarter = [F.year("sale_date").alias("SaleYear"), F.quarter("sale_date").alias("SaleQuarter")]
    summed = priced.groupBy(*quarter).agg(profit("cost_price").alias("ProfitAtSale"), profit("cost_today").alias("ProfitToday"))
    return summed.withColumn("Restatement", (F.col("ProfitToday") - F.col("ProfitAtSale")).cast(TOTAL))


def sales_restatement(facts: DataFrame, close_days: int = 7) -> DataFrame:
    """Per month: sales as known when the month closed, sales as known now, and the change.

    A month closes ``close_days`` days after its last day, at the end of that
    day in UTC.  Each loaded row of a transaction holds until the next one, so
    both figures come from one pass over these versions.
    """
    loads = facts.select("transaction_id", "loaded_at", "sale_date", line_gross("quantity", "unit_price").alias("amount"))
    dated = versions(loads, "transaction_id", "loaded_at", ["sale_date", "amount"])
    month = F.trunc("sale_date", "month")
    close = utc_midnight(F.date_add(F.last_day("sale_date"), close_days + 1))
    at_close = (F.col("loaded_at") < close) & (F.col("valid_to").isNull() | (F.col("valid_to") >= close))
    now = F.col("valid_to").isNull()

    def total(counted):
        return F.coalesce(F.sum(F.when(counted, F.col("amount"))), F.lit(0)).cast(TOTAL)

    summed = dated.where(at_close | now).groupBy(month.alias("Period")).agg(total(at_close).alias("ReportedSales"), total(now).alias("CurrentSales"))
    return summed.withColumn("Change", (F.col("CurrentSales") - F.col("ReportedSales")).cast(TOTAL))


def sales_growth_drivers(facts: DataFrame) -> DataFrame:
    """Per year: how much of the change in gross sales came from volumes, prices, and products new or gone.

    Compares with the latest earlier year that has rows.  A product sold in both
    years changes sales by its volume, at the old average price, and by its
    price, on the new volume; any other product changes the range.  Rows are
    summed per year and product first, and everything after works on those sums.
    """
    sums = facts.groupBy(F.year("sale_date").alias("year"), "product_id").agg(
        F.sum("quantity").alias("units"), money_sum(line_gross("quantity", "unit_price")).alias("gross")
    )
    # A handful of rows: one for each year.
    in_order = Window.orderBy("year")
    years = sums.select("year").distinct().select("year", F.lag("year").over(in_order).alias("before"), F.lead("year").over(in_order).alias("after"))
    dated = sums.join(years, "year")

    # Each sum counts twice: in its own year, and as the figure before the year that follows.
    current = dated.select(F.col("year").alias("SaleYear"), F.col("before").alias("PrevYear"), "product_id", F.col("units").alias("q1"), F.col("gross").alias("s1"))
    earlier = dated.select(F.col("after").alias("SaleYear"), F.col("year").alias("PrevYear"), "product_id", F.col("units").alias("q0"), F.col("gross").alias("s0"))
    both = current.unionByName(earlier, allowMissingColumns=True).where("SaleYear IS NOT NULL AND PrevYear IS NOT NULL")
    figures = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("q0", "q1", "s0", "s1")]
    products = both.groupBy("SaleYear", "PrevYear", "product_id").agg(*figures)
    kept = (F.col("q0") > 0) & (F.col("q1") > 0)
    before, now = F.col("s0").cast("double") / F.col("q0"), F.col("s1").cast("double") / F.col("q1")

    def effect(of_product):
        return F.round(F.coalesce(F.sum(F.when(kept, of_product)), F.lit(0.0)), 2)

    change = F.col("s1") - F.col("s0")
    return products.groupBy("SaleYear", "PrevYear").agg(
        effect((F.col("q1") - F.col("q0")) * before).alias("VolumeEffect"),
        effect((now - before) * F.col("q1")).alias("PriceEffect"),
        money_sum(F.when(kept, F.lit(0)).otherwise(change)).alias("RangeEffect"),
        money_sum(change).alias("Change"),
    )


def customer_retention(facts: DataFrame) -> DataFrame:
    """Per quarter of first purchase and quarters since: customers who still buy, their share, and their sales.

    Sales are summed per customer and quarter first.  The window that finds each
    customer's first quarter then sees one row for each of its quarters.
    """
    quarter = F.trunc("sale_date", "quarter").alias("quarter")
    active = facts.groupBy("customer_id", quarter).agg(money_sum(line_gross("quantity", "unit_price")).alias("gross"))
    first = F.min("quarter").over(Window.partitionBy("customer_id"))
    since = (F.months_between("quarter", "CohortQuarter") / 3).cast("int")
    cohorts = active.withColumn("CohortQuarter", first).groupBy("CohortQuarter", since.alias("QuartersSince"))
    counted = cohorts.agg(F.count(F.lit(1)).alias("ActiveCustomers"), F.sum("gross").cast(TOTAL).alias("GrossSales"))
    # Everybody buys in the quarter that makes them part of a cohort.
    size = F.max(F.when(F.col("QuartersSince") == 0, F.col("ActiveCustomers"))).over(Window.partitionBy("CohortQuarter"))
    return counted.withColumn("CohortCustomers", size).select(
        "CohortQuarter",
        "QuartersSince",
        "CohortCustomers",
        "ActiveCustomers",
        pct_of("ActiveCustomers", "CohortCustomers").alias("RetentionPct"),
        "GrossSales",
    )


def customer_history(customers: DataFrame, files: DataFrame) -> DataFrame:
    """Every version of each customer, numbered by time, with the time it was valid.

    A customer of the dimension has been valid since always (``ValidFrom`` is
    NULL); each delivered element that changes a field starts a new version.
    """
    fields = [c for c in CUSTOMER_COLUMNS if c != "customer_id"]
    delivered = customer_json.load_customer_elements(files)
    # Of the elements received at one moment the last counts.
    last = latest_per_key(delivered, ["customer_id", "received_at"], ["file_name", "element_index"])
    start = current_customers(customers).withColumn("received_at", F.lit(None).cast("timestamp"))
    every = start.unionByName(last.select(*start.columns)).withColumn("held", F.struct(*fields))
    by_time = Window.partitionBy("customer_id").orderBy(F.col("received_at").asc_nulls_first())
    is_first, same = F.row_number().over(by_time) == 1, F.lag("held").over(by_time).eqNullSafe(F.col("held"))
    changed = every.withColumn("changed", is_first | ~same).where("changed")
    return changed.select(
        F.col("customer_id").alias("CustomerID"),
        F.row_number().over(by_time).alias("Version"),
        F.col("customer_name").alias("CustomerName"),
        F.col("customer_segment").alias("CustomerSegment"),
        F.col("city").alias("City"),
        F.col("country").alias("Country"),
        F.col("received_at").alias("ValidFrom"),
        F.lead("received_at").over(by_time).alias("ValidTo"),
    )
