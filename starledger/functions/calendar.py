"""Calendar columns and date buckets, all built-in JVM expressions.

Names are full English names (``September``, ``Wednesday``) in the
proleptic Gregorian calendar; dates carry no time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Full English month names, January first, and weekday names, Sunday first
# (the numbering of Spark's ``dayofweek``).  A lookup by number is cheaper per
# row than formatting the date.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _names(names: list[str]) -> Column:
    return F.array(*[F.lit(n) for n in names])


def calendar_columns(date: str | Column) -> dict[str, Column]:
    """SaleYear, SaleQuarter, QuarterLabel ('Q3 2024'), MonthName, MonthNum, DayOfWeek."""
    d = _c(date)
    return {
        "SaleYear": F.year(d),
        "SaleQuarter": F.quarter(d),
        "QuarterLabel": F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit(" "), F.year(d).cast("string")),
        "MonthName": F.element_at(_names(MONTH_NAMES), F.month(d)),
        "MonthNum": F.month(d),
        "DayOfWeek": F.element_at(_names(DAY_NAMES), F.dayofweek(d)),
    }


def period_unit(granularity: str | None) -> str:
    """'Year' and 'Quarter' pick those units; any other value, NULL included, means month."""
    if granularity == "Year":
        return "year"
    if granularity == "Quarter":
        return "quarter"
    return "month"


def period_start(date: str | Column, granularity: str | None) -> Column:
    """First day of the year, quarter or month holding ``date``, as a date.

    The unit is resolved in Python, so the plan holds one constant ``trunc``.
    """
    return F.trunc(_c(date), period_unit(granularity))


def utc_date(moment: str | Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(moment)) / 86_400).cast("int"))


def utc_midnight(date: str | Column) -> Column:
    """The moment at which ``date`` begins in UTC, whatever the session's time zone."""
    return F.timestamp_seconds(F.unix_date(_c(date)).cast("long") * 86_400)
