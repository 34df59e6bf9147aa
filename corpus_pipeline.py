"""Prepare a text corpus for training: filter, deduplicate, redact, mix, tokenise.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, base)`` and
works on all rows that the stage before it kept; ``base`` is the folder of the
stored tables.  All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm import bpe, mixing, ngram_join, secret_scan, toxicity
from starledger.llm.batches import bound_batches
from starledger.session import new_work_path
from starledger.sources.tables import table_path


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with new texts, and ``n_chars`` to match where there is such a column."""
    changed = docs.select(F.struct("*").alias("doc"), text.alias("text"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.coalesce(F.length("text").cast("long"), F.col("doc.n_chars"))
    return changed.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the toxicity grammar doesn't reject; null and empty texts stay, and copies share their text's fate."""
    bound_batches(spark)
    model = toxicity.fit_toxicity_model(docs, spark.read.parquet(table_path(base, "labels")))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of similar texts; see ``one_of_each_class`` for texts without words."""
    bound_batches(spark)
    return ngram_join.one_of_each_class(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with a mark in place of each secret; null texts stay null and empty ones empty."""
    bound_batches(spark)
    return _with_text(docs, secret_scan.redact(F.col("text"), secret_scan.secret_spans(F.col("text"))))


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their target weights."""
    mixed = mixing.mixed_documents(docs)
    return _with_text(mixed, F.col("text"))


def tokenise(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """``doc_id, source, n_tokens, ids``: token ids as packed little-endian unsigned 32-bit integers."""
    bound_batches(spark)
    ranks = bpe.read_ranks(spark, bpe.default_ranks_path())
    coded = docs.select("doc_id", "source", bpe.bpe_encode(F.col("text"), ranks).alias("ids"))
    return coded.select("doc_id", "source", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply every stage to the stored documents; each result is written and read back for the next."""
    path = new_work_path(spark, "corpus")
    docs = spark.read.parquet(table_path(base, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, base).write.mode("overwrite").parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
