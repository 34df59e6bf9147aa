"""The corpus jobs over stored tables: ``f(spark, base)`` for each operator of this package.

Each job applies its operator to every row of its table and returns one row for
each document or result, with digests that make two runs easy to compare.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm import bpe, language, mixing, ngram_join, onebit, packing, pieces, pii, secret_scan, toxicity, vafile, vbyte
from starledger.llm.batches import bound_batches
from starledger.llm.sampling import held_out
from starledger.llm.spans import count_of, joined, of_kinds
from starledger.session import new_work_path
from starledger.sources.tables import table_path


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(table_path(base, name))


def _span_digest(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts by kind, a digest of the spans of ``kinds``, and all spans as text."""
    base = F.sha2(joined(of_kinds(F.col("spans"), kinds)), 256)
    counts = [count_of(F.col("spans"), kind).alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, base.alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document."""
    docs = _table(spark, base, "documents")
    return _span_digest(docs.select("doc_id", secret_scan.secret_spans(F.col("text")).alias("spans")), secret_scan.PATTERN_KINDS)


def languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document."""
    docs = _table(spark, base, "documents")
    model = language.fit_language_model(docs)
    labelled = docs.select("doc_id", language.language_of(F.col("text"), model).alias("label"))
    return labelled.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "label.lang_pred", "label.score")


def token_round_trip(spark: SparkSession, base: str, ranks_path: str | None = None) -> DataFrame:
    """Every document's token ids, and its bytes decoded from them, as digests."""
    ranks = bpe.read_ranks(spark, ranks_path or bpe.default_ranks_path())
    coded = _table(spark, base, "documents").select("doc_id", bpe.bpe_encode(F.col("text"), ranks).alias("ids"))
    decoded = coded.select("doc_id", "ids", bpe.bpe_decode(F.col("ids"), ranks).alias("decoded"))
    return decoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document."""
    return _span_digest(pii.personal_data(_table(spark, base, "documents")), pii.KINDS)


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document a mix of all sources takes."""
    mixed = mixing.mix(_table(spark, base, "documents"))
    return mixed.select("doc.doc_id", "size", "source_size", "target", "taken")


def token_files(spark: SparkSession, base: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write every document's token ids to files and summarise what is read back."""
    tokenizer = pieces.read_tokenizer(spark, tokenizer_path or vbyte.default_tokenizer_path())
    folder = new_work_path(spark, "token-files")
    vbyte.write_token_files(_table(spark, base, "documents"), tokenizer, folder)
    stored = vbyte.read_token_files(spark, folder)
    return stored.select("doc_id", "start", "n_tokens", _crc32(F.col("ids")).alias("ids_crc32"))


def _crc32(ids: Column, kind: str = "<u4") -> Column:
    """CRC-32 of packed ids of type ``kind``, taken as little-endian unsigned 32-bit integers."""

    @F.pandas_udf("long")
    def crc(values: pd.Series) -> pd.Series:
        return values.map(lambda packed: zlib.crc32(np.frombuffer(packed, kind).astype("<u4"))).astype("int64")

    return crc(ids)


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Class and number of links of every document: five-word n-grams, similarity 0.8 or more."""
    return ngram_join.similarity_classes(_table(spark, base, "documents").select("doc_id", "text"))


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = _table(spark, base, "documents")
    model = toxicity.fit_toxicity_model(docs, _table(spark, base, "labels"))
    scored = docs.select("doc_id", toxicity.toxicity_score(F.col("text"), model).alias("score"))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"))


def top_inner_products(spark: SparkSession, base: str) -> DataFrame:
    """The 5 largest inner products of every fiftieth vector, in whole numbers."""
    vectors = vafile.scaled_to_integers(_table(spark, base, "embeddings"))
    found = vafile.exact_top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)
    return found.withColumn("score", F.col("score").cast("long"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """20 near neighbours of every twentieth vector."""
    vectors = _table(spark, base, "embeddings")
    return onebit.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)


def packed_documents(spark: SparkSession, base: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 4,096 tokens."""
    tokenizer = pieces.read_tokenizer(spark, tokenizer_path or packing.default_tokenizer_path())
    packed = packing.pack_documents(_table(spark, base, "documents"), tokenizer)
    crc = _crc32(F.col("ids"), pieces.encoder(tokenizer).id_type).alias("ids_crc32")
    return packed.select("doc_id", "piece", "start", "length", crc, "sequence_id", "offset")
