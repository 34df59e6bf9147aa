"""Bounded, repeatable samples of labelled rows for fitting small models.

Every model here is fitted on at most ``per_label`` rows of each label, drawn
by a hash of the row's key.  The draw is made where the rows are read: a first
pass counts the labels, and each label's rows are then thinned to about twice
the wanted number before any of them is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model is fitted on; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, label: str, per_label: int, seed: int = 0) -> DataFrame:
    """At most ``per_label`` rows of each label, chosen by hashed key.

    Rows with a null label are left out.  An empty input gives an empty sample.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).agg(F.count("*").alias("_count"))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    thinned = rows.join(F.broadcast(counts), label).where(draw < (2.0 * per_label + 20) / F.col("_count")).select(*rows.columns)
    rank = Window.partitionBy(label).orderBy(draw, F.col(key))
    return thinned.withColumn("_rank", F.row_number().over(rank)).where(F.col("_rank") <= per_label).drop("_rank")
