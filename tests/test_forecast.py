"""Demand forecasts: exact small cases, no look ahead, and errors below those of plain guesses."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starledger import jobs
from starledger.plans.forecast import demand_forecast, month_factors
from starledger.sources.tables import read_facts

from .compare import duckdb_rows, normalize
from .rows import fact, facts_df

END = dt.date(2024, 12, 31)

SOLD_SQL = """
WITH m AS (SELECT product_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, sum(quantity) AS n FROM transaction_facts GROUP BY 1, 2),
p AS (SELECT DISTINCT product_id FROM transaction_facts WHERE sale_date <= DATE '2024-12-31'),
c AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS period)
SELECT p.product_id, period, CAST(coalesce(a.n, 0) AS BIGINT), CAST(coalesce(b.n, 0) AS BIGINT)
FROM p CROSS JOIN c LEFT JOIN m a ON a.product_id = p.product_id AND a.month = period
LEFT JOIN m b ON b.product_id = p.product_id AND b.month = period - INTERVAL 1 YEAR"""


def test_season_and_level():
    # Two years: 10 a month, but 20 each December; the second year sells twice as much.
    market = {dt.date(2023 + y, m, 1): (1 + y) * (20 if m == 12 else 10) for y in (0, 1) for m in range(1, 13)}
    months, factors = month_factors(market, END)
    mean, level = 390 / 24, (260 / 12) / (390 / 24)
    assert months == 24
    assert factors == pytest.approx([level * 15 / mean] * 11 + [level * 30 / mean])
    assert month_factors({}, END) == (1, [0.0] * 12)
    assert month_factors({dt.date(2024, 12, 1): 5}, END) == (1, [1.0] * 12)


def test_small_tables(spark):
    rows = [fact(1, "A", qty=6, date=dt.date(2024, 11, 5)), fact(2, "A", qty=2, date=END), fact(3, "B", qty=-3, date=END)]
    later = [fact(4, "A", qty=900, date=dt.date(2025, 1, 1)), fact(5, "NEW", qty=9, date=dt.date(2025, 1, 1)), fact(6, "A", qty=7, date=dt.date(2026, 1, 1))]
    before = {(r["ProductID"], r["Period"]): r for r in demand_forecast(facts_df(spark, rows), END).collect()}
    after = {(r["ProductID"], r["Period"]): r for r in demand_forecast(facts_df(spark, rows + later), END).collect()}
    assert len(before) == 24 and before.keys() == after.keys()
    assert all(r["Forecast"] == after[k]["Forecast"] >= 0 for k, r in before.items())
    assert after["A", dt.date(2025, 1, 1)]["Actual"] == 900 and before["A", dt.date(2025, 1, 1)]["Actual"] == 0
    assert after["A", dt.date(2025, 11, 1)]["LastYear"] == 6 and after["B", dt.date(2025, 12, 1)]["LastYear"] == -3
    assert demand_forecast(facts_df(spark, later), END).count() == 0
    with pytest.raises(ValueError):
        demand_forecast(facts_df(spark, rows), dt.date(2024, 12, 30))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sold_units(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    found = jobs.demand_forecast(spark, base).select("ProductID", "Period", "Actual", "LastYear").collect()
    assert normalize([tuple(r) for r in found]) == normalize(duckdb_rows(base, SOLD_SQL)[1])


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("year", [2022, 2023, 2024])
def test_errors_are_below_those_of_plain_guesses(spark, data_root, folder, year):
    facts, end = read_facts(spark, os.path.join(data_root, folder)), dt.date(year, 12, 31)
    mean = facts.where(F.col("sale_date") <= end).groupBy(F.col("product_id").alias("ProductID")).agg((F.sum("quantity") / (12 * (year - 2019))).alias("Mean"))
    squared = [F.sum((F.col(c) - F.col("Actual")) ** 2) for c in ("Forecast", "LastYear", "Mean")]
    ours, last_year, average = demand_forecast(facts, end).join(mean, "ProductID").agg(*squared).first()
    assert ours < last_year
    if folder == "sf0.1":
        assert ours < average
