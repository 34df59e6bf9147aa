"""Measures of the sales model, defined once as ``Column`` expressions.

The central rule: multiply per row, then sum; divide only after summing.
Money stays in exact decimals through every sum; only ratios become doubles,
and a ratio with a zero or missing divisor is NULL rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starledger.schema import TOTAL


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def cost_or_zero(cost: str | Column = "CostPrice") -> Column:
    """A missing product cost counts as zero."""
    return F.coalesce(_c(cost), F.lit(0).cast("decimal(10,2)"))


def line_gross(quantity: str | Column = "Quantity", price: str | Column = "UnitPrice") -> Column:
    """Gross sales of one line: quantity times unit price, exact."""
    return _c(quantity) * _c(price)


def line_cost(quantity: str | Column = "Quantity", cost: str | Column = "CostPrice") -> Column:
    """Total cost of one line: (cost, or 0) times quantity, exact."""
    return cost_or_zero(cost) * _c(quantity)


def line_profit(
    quantity: str | Column = "Quantity", price: str | Column = "UnitPrice", cost: str | Column = "CostPrice"
) -> Column:
    """Profit of one line: (price minus cost, or 0) times quantity, exact."""
    return (_c(price) - cost_or_zero(cost)) * _c(quantity)


def money_sum(line: Column) -> Column:
    """Exact sum of a per-line money expression, as decimal(38,2)."""
    return F.sum(line).cast(TOTAL)


def gross_sales_sum(quantity: str | Column = "Quantity", price: str | Column = "UnitPrice") -> Column:
    return money_sum(line_gross(quantity, price))


def profit_sum(
    quantity: str | Column = "Quantity", price: str | Column = "UnitPrice", cost: str | Column = "CostPrice"
) -> Column:
    return money_sum(line_profit(quantity, price, cost))


def pct_of(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole as a double; NULL when whole is 0 or NULL."""
    w = _c(whole).cast("double")
    return F.when(w != 0, F.lit(100.0) * _c(part).cast("double") / w)


def margin_pct(profit: str | Column = "Profit", gross: str | Column = "GrossSales") -> Column:
    """Profit margin percent: a ratio of summed profit to summed gross sales."""
    return pct_of(profit, gross)


def per_count(total: str | Column, count: str | Column) -> Column:
    """total / count as a double; NULL when count is 0 or NULL."""
    n = _c(count).cast("double")
    return F.when(n != 0, _c(total).cast("double") / n)


def growth_pct(current: str | Column, previous: str | Column) -> Column:
    """(current - previous) / |previous| * 100 as a double; NULL without a non-zero base."""
    prev = _c(previous)
    change = (_c(current) - prev).cast("double")
    return F.when(prev != 0, change / F.abs(prev.cast("double")) * F.lit(100.0))


def round_half_up(x: str | Column, places: int) -> Column:
    """Round half away from zero (SQL ROUND), keeping the column's type."""
    return F.round(_c(x), places)
