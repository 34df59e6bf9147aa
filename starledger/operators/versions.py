"""Versions of a row over time: change rows turned into intervals, and joins as of a moment.

A change is valid from its own moment until the next change of its key.  One
window finds both ends, so any past state can be read with a comparison
instead of one pass for each moment of interest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def versions(changes: DataFrame, key: str, at: str, order: Sequence[str] = ()) -> DataFrame:
    """``changes`` with ``valid_to``: the moment of the key's next change, NULL for the last.

    A version holds from ``at``, inclusive, to ``valid_to``, exclusive.  Of
    several changes at one moment the last by ``order`` and then by the other
    columns counts; the rest never held and are left out.  ``at`` has no NULLs.  Keys are expected to
    have few changes each: aggregate a key that repeats without bound first.
    """
    others = [c for c in changes.columns if c not in (key, at, *order)]
    following = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in (at, *order, *others)])
    dated = changes.withColumn("valid_to", F.lead(at).over(following))
    return dated.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col(at)))


def valid_at(at: str | Column, moment: str | Column) -> Column:
    """Did a version that began at ``at`` hold at ``moment``?  Reads ``valid_to`` beside it."""
    at, moment = (F.col(c) if isinstance(c, str) else c for c in (at, moment))
    return (at <= moment) & (F.col("valid_to").isNull() | (moment < F.col("valid_to")))


def join_as_of(rows: DataFrame, dated: DataFrame, key: str, moment: str, at: str) -> DataFrame:
    """Each row with the version of its key that held at ``moment``, or with NULLs.

    ``dated`` comes from ``versions``.  The join is an equality on the key with
    a range beside it, and a row meets one version at most.
    """
    right = dated.withColumnRenamed(key, "__key")
    matched = rows.join(right, (rows[key] == right["__key"]) & valid_at(right[at], rows[moment]), "left")
    return matched.drop("__key", at, "valid_to")
