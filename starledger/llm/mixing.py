"""Mixing sources to target weights by capped water-filling.

Each source has a size in words, a weight and a cap: at most ``max_epochs``
times its size.  The wanted total is poured out by weight.  A source that would
overflow is clamped at its cap and its excess goes to the others by weight,
until nothing overflows.  Clamping happens in order of cap over weight, so the
water level of that process follows from running sums over the ordered
sources: one row per source, no iteration.

A target above a source's size repeats its documents whole; the fraction left
is filled by documents in seeded random order, the last one cut to fit.  All
steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.session import new_work_path

# Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
LEADING_WORD = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"
# Slices of a source by random order.  Only documents of the one slice in which
# the fraction ends are put in exact order.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, total: Column, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of ``source_size`` and ``weight``, one row for each source.

    Targets share ``total`` by weight, none above ``max_epochs * source_size``.
    If the caps together hold less than ``total``, every source is at its cap.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(cap / F.col("weight"), F.col("rank"))
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (total - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    # The level at the first source that does not overflow is the final one.
    open_level = F.when(level * F.col("weight") <= cap, level)
    final = F.first(open_level, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return sources.withColumn("target", F.coalesce(F.least(cap, final * F.col("weight")), cap))


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """``source, source_size, target`` from one row of ``source, source_size`` for each source.

    Sources in code-point order, null last, take ``weights`` in turn, and share
    ``share`` times the summed size of all.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") - 1) % len(weights) + 1)
    wanted = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    ranked = sources.withColumn("rank", rank).withColumn("weight", turn).withColumn("wanted", wanted)
    return water_fill(ranked, F.col("wanted"), max_epochs).select("source", "source_size", "target")


def _quotas(sized: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """For each source its target, whole repetitions, and where in its random order the fraction ends.

    Reads the documents once, into one sum for each source and slice.  The
    result has a row for each source and is read back from a table, so Spark
    knows its size when it plans the join with the documents.
    """
    spark, path = sized.sparkSession, new_work_path(sized.sparkSession, "mixing")
    sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")).write.mode("overwrite").parquet(f"{path}/slices")
    slices = spark.read.parquet(f"{path}/slices")
    targets = source_targets(
        slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, share, max_epochs
    )
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    targets = (
        targets.withColumn("whole", whole)
        .withColumn("extra", F.floor("target") - F.col("whole") * F.col("source_size"))
        .withColumnRenamed("source", "of")
    )
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("slice_size").over(earlier), F.lit(0))
    last = (F.col("before") < F.col("extra")) & (F.col("before") + F.col("slice_size") >= F.col("extra"))
    ends = slices.withColumn("before", before).join(targets, F.col("source").eqNullSafe(F.col("of")))
    keys = ["of", "source_size", "target", "whole"]
    ends.groupBy(*keys).agg(
        F.max(F.when(last, F.col("slice"))).alias("last_slice"),
        F.max(F.when(last, F.col("extra") - F.col("before"))).alias("left"),
    ).write.mode("overwrite").parquet(f"{path}/quotas")
    return spark.read.parquet(f"{path}/quotas")


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """How many words of each document the mix takes: ``doc, size, source_size, target, taken``.

    One row for each row of ``docs``, which is kept whole in the struct ``doc``.
    ``taken`` counts repeats: one and a half times the size means a whole copy
    and the first half of another.  It adds up to each source's target, rounded
    down, and is 0 for a document without words.  Documents with a null source
    form a source.  The random order depends on the seed, the id and the text
    alone, so reruns agree.
    """
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = docs.select(
        F.struct("*").alias("doc"), F.col("source"), word_count(F.col("text")).alias("size"), draw.alias("draw")
    ).withColumn("slice", F.pmod("draw", F.lit(SLICES)))
    quotas = _quotas(sized, weights, share, max_epochs)

    rows = sized.join(quotas, F.col("source").eqNullSafe(F.col("of")))
    split = F.coalesce(F.col("slice") == F.col("last_slice"), F.lit(False))
    running = Window.partitionBy("source").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.coalesce(F.sum("size").over(running), F.lit(0))
    cut = F.greatest(F.lit(0), F.least(F.col("size"), F.col("left") - ahead))
    whole_part = F.when(F.col("slice") < F.col("last_slice"), F.col("size")).otherwise(0)
    parts = rows.where(~split).withColumn("part", whole_part).unionByName(rows.where(split).withColumn("part", cut))
    taken = (F.col("whole") * F.col("size") + F.col("part")).cast("long")
    return parts.select("doc", "size", "source_size", "target", taken.alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, each repeated as often as the mix takes it.

    One copy in each source may end early, after a word.  Rows that the mix
    does not take are gone, and so are those without words.
    """
    plan = mix(docs, **options).where("taken > 0")
    full, rest = F.floor(F.col("taken") / F.col("size")), F.col("taken") % F.col("size")
    copies = F.concat(
        F.array_repeat(F.lit(None).cast("long"), full.cast("int")), F.when(rest > 0, F.array(rest)).otherwise(F.array())
    )
    text = F.col("doc.text")
    beginning = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(LEADING_WORD), F.lit(0)), 1, F.col("words").cast("int")), "")
    cut = F.when(F.col("words").isNull(), text).otherwise(beginning)
    return plan.withColumn("words", F.explode(copies)).select(
        *[cut.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns]
    )
