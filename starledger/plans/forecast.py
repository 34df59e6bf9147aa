"""How many units of each product will sell in the coming months."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONTHS_AHEAD = 12


def month_after(month: dt.date, n: int) -> dt.date:
    """The first day of the month ``n`` months after the one holding ``month``; ``n`` may be negative."""
    years, index = divmod(month.year * 12 + month.month - 1 + n, 12)
    return dt.date(years, index + 1, 1)


def month_factors(market: Mapping[dt.date, int], last_day: dt.date) -> tuple[int, list[float]]:
    """Known months, and what each coming month sells compared with the average known one.

    ``market`` holds the units of all products by month.  A factor is the level
    of the last twelve months times the season: the average of the same calendar
    month in all years.  Both are taken over all products, as one product's
    months are mostly chance.
    """
    first = min(market, default=last_day)
    months = (last_day.year - first.year) * 12 + last_day.month - first.month + 1
    known = [market.get(month_after(last_day, -i), 0) for i in range(months)]  # the latest first
    mean = sum(known) / months
    if mean <= 0:
        return months, [0.0] * MONTHS_AHEAD
    recent = known[:12]
    level = sum(recent) / len(recent) / mean
    factors = []
    for ahead in range(MONTHS_AHEAD):
        same = known[11 - ahead :: 12]
        season = sum(same) / len(same) / mean if same else 1.0
        factors.append(max(0.0, level * season))
    return months, factors


def demand_forecast(facts: DataFrame, last_day: dt.date) -> DataFrame:
    """Expected units of each product in each of the twelve months after ``last_day``, a month's last day.

    Beside them stand the units sold in that month (``Actual``, 0 while it has no
    rows) and twelve months before it (``LastYear``).  A forecast is the
    product's average month, over all months known, times the month's factor
    (``month_factors``).  Only rows up to ``last_day`` have a part in it.
    Products without such rows have no forecast.
    """
    if month_after(last_day, 1) != last_day + dt.timedelta(days=1):
        raise ValueError(f"{last_day} is not the last day of a month")
    month, units = F.trunc("sale_date", "month").alias("month"), F.sum("quantity").alias("units")
    # One number for each month in the calendar.
    market = facts.where(F.col("sale_date") <= F.lit(last_day)).groupBy(month).agg(units).collect()
    months, factors = month_factors({r["month"]: r["units"] for r in market}, last_day)

    end = month_after(last_day, MONTHS_AHEAD + 1)
    monthly = facts.where(F.col("sale_date") < F.lit(end)).groupBy("product_id", month).agg(units)
    known = F.col("month") <= F.lit(last_day)
    near = F.when(F.col("month") >= F.lit(month_after(last_day, -11)), F.struct("month", "units"))
    products = monthly.groupBy("product_id").agg(
        F.sum(F.when(known, F.col("units"))).alias("known_units"),
        # At most 24 months.
        F.map_from_entries(F.collect_list(near)).alias("by_month"),
    )
    coming = [
        F.struct(F.lit(month_after(last_day, i + 1)).alias("period"), F.lit(month_after(last_day, i - 11)).alias("before"), F.lit(f).alias("factor"))
        for i, f in enumerate(factors)
    ]
    each = products.where("known_units IS NOT NULL").withColumn("coming", F.explode(F.array(*coming))).select("*", "coming.*")

    def sold(in_month: str):
        return F.coalesce(F.try_element_at("by_month", F.col(in_month)), F.lit(0)).cast("long")

    return each.select(
        F.col("product_id").alias("ProductID"),
        F.col("period").alias("Period"),
        F.greatest(F.lit(0.0), F.col("known_units") / F.lit(float(months)) * F.col("factor")).alias("Forecast"),
        sold("period").alias("Actual"),
        sold("before").alias("LastYear"),
    )
