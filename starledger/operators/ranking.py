"""Ranking operators over aggregated rows.

Rankings always run after a grouped aggregate, so the rows being ranked are
groups, not fact rows.  ``rank() <= n`` and ``row_number() <= k`` filters are
planned by Spark with a per-partition group limit before the final window,
so only candidate rows travel to the ranking task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows by ``order`` (never more than ``k``).

    Planned as a take-ordered (per-partition top k, then a merge of k rows per
    partition), not a global sort.  ``rank_col`` numbers the kept rows 1..k.
    """
    if k < 0:
        raise ValueError("k must be >= 0")
    limited = df.orderBy(*order).limit(k)
    if rank_col is None:
        return limited
    # The window runs over at most k rows.
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, k: int, group: Sequence[str], order: Sequence[Column], rank_col: str) -> DataFrame:
    """The first ``k`` rows by ``order`` within each group, numbered 1..k in ``rank_col``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def within_rank(df: DataFrame, n: int, value: str, rank_col: str) -> DataFrame:
    """Rows ranked within the top ``n`` by ``value`` descending, ties sharing a rank.

    Rank is 1 + the number of rows with a strictly greater value, so more than
    ``n`` rows survive when ties cross the cut.  NULL values rank last.
    """
    w = Window.orderBy(F.col(value).desc_nulls_last())
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= n)
