"""Joins of the star schema.

Dimension joins are left outer equi-joins that keep the fact's grain: an
unmatched fact row stays once with NULL dimension fields, and a fact row that
matches several dimension rows appears once per match.  No broadcast is
forced: Spark broadcasts a dimension only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise plans a sort-merge join,
whose skewed partitions (a hot customer or product) adaptive execution splits
at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_dimension(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Left outer exact-match join of ``facts`` to ``dim`` on fact_key = dim_key.

    Both key columns stay in the result under their own names, so the caller
    chooses whether to keep the fact's key or the dimension's.
    """
    if fact_key == dim_key:
        raise ValueError("rename the dimension key so both keys survive the join")
    return facts.join(dim, facts[fact_key] == dim[dim_key], "left")


def orphan_keys(facts: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None) -> DataFrame:
    """Fact key values (NULL included) that match no dimension row, with their fact row count ``__rows``.

    Fact rows are counted per key first (partial aggregation before the
    shuffle), so only one row per key value meets the dimension's keys: the
    check shuffles key counts, never the fact rows themselves.
    """
    dim_key = dim_key or key
    per_key = facts.groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
    keys = dim.select(F.col(dim_key).alias("__dim_key")).distinct()
    return per_key.join(keys, per_key[key] == keys["__dim_key"], "left_anti")


def orphans(facts: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None) -> DataFrame:
    """Fact rows whose key matches no dimension row.

    A fact row with any match never appears, however many dimension rows
    match.  The orphan key values are found at key level (``orphan_keys``)
    and the rows pulled with a semi join that is broadcast when the orphan
    keys are few, so the fact table is scanned twice but never shuffled.
    """
    ids = orphan_keys(facts, dim, key, dim_key).select(F.col(key).alias("__orphan_key"))
    ids = broadcast_if_small(ids)
    return facts.join(ids, facts[key].eqNullSafe(ids["__orphan_key"]), "left_semi")


def has_match_flag(facts: DataFrame, dim: DataFrame, key: str, flag: str, dim_key: str | None = None) -> DataFrame:
    """Add boolean ``flag``: does the fact row's key occur in the dimension?

    The dimension's keys are made distinct first, so the fact's row count is
    unchanged; the distinct step is a partial (map-side) aggregate.
    """
    dim_key = dim_key or key
    keys = dim.select(F.col(dim_key).alias(f"__{flag}_key")).where(F.col(f"__{flag}_key").isNotNull()).distinct()
    joined = facts.join(keys, facts[key] == keys[f"__{flag}_key"], "left")
    return joined.withColumn(flag, F.col(f"__{flag}_key").isNotNull()).drop(f"__{flag}_key")


# Largest number of rows a computed side may have to be broadcast.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    Meant for narrow sides such as key lists, whose rows take tens of bytes.
    The rows are counted where they are, so only counts travel; beyond the bound the join stays a shuffle
    join, whose skewed partitions adaptive execution splits.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
