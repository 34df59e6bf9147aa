"""Token-id files: frequency-ranked ids in byte-aligned variable-length coding.

The commonest id becomes 0, the next 1 and so on.  Each rank takes one to four
data bytes; the lengths of four ranks share one control byte, kept apart from
the data.  Decoding looks the control bytes up in a table of lengths and
gathers the data bytes with numpy, without a branch for each id.

A folder holds ``codebook`` (one row with the ids in order of rank) and
``tokens``: Parquet files in ascending order of document, one row for each,
with its number of ids, its control bytes and its data bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starledger.llm.pieces import id_type, token_ids
from starledger.session import new_work_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0

# Data bytes of each of the four ranks that a control byte describes.
SHIFTS = np.array([0, 2, 4, 6], np.uint8)
LENGTHS = (np.arange(256, dtype=np.uint8)[:, None] >> SHIFTS & 3) + 1


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit ranks."""
    ranks = ranks.astype("<u4", copy=False)
    codes = (ranks > 0xFF).astype(np.uint8)
    if ranks.max(initial=0) > 0xFFFF:
        codes += (ranks > 0xFFFF).astype(np.uint8) + (ranks > 0xFFFFFF)
    fours = np.zeros(len(ranks) + -len(ranks) % 4, np.uint8)
    fours[: len(ranks)] = codes
    control = (fours.reshape(-1, 4) << SHIFTS).sum(1, dtype=np.uint8)
    used = np.arange(4) <= codes[:, None]
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks that ``pack`` wrote."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    ranks = np.zeros((n, 4), np.uint8)
    ranks[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return ranks.view("<u4").ravel()


def count_ids(packed: DataFrame, kind: str) -> DataFrame:
    """``id, n`` for each id in a column of packed ids; a task sends on one row for each id it has met."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            # All texts of a batch at once: an array as long as the vocabulary for each would cost more than the counting.
            found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), kind))
            if len(found) > len(total):
                total, found = found, total
            total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    return packed.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, tokenizer: str, folder: str) -> None:
    """Encode ``docs`` and write their ids under ``folder``, in ascending order of ``doc_id``, nulls first.

    Texts are encoded once, into a table in the work folder that the count of
    ids and the final coding both read.  The codebook is as large as the
    vocabulary.  Each row also holds ``ahead``, the number of ids of the rows
    before it in its part.
    """
    spark, path = docs.sparkSession, new_work_path(docs.sparkSession, "token-ids")
    docs.select("doc_id", token_ids(F.col("text"), tokenizer, END_ID).alias("ids")).write.mode("overwrite").option(
        "compression", "zstd"
    ).parquet(path)
    table, kind = spark.read.parquet(path), id_type(Tokenizer.from_str(tokenizer))
    by_rank = [r["id"] for r in count_ids(table.select("ids"), kind).orderBy(F.desc("n"), "id").collect()]
    spark.createDataFrame([(by_rank,)], "ids array<long>").coalesce(1).write.parquet(f"{folder}/codebook")
    ranks = np.zeros(max(by_rank, default=0) + 1, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ahead = 0
        for batch in batches:
            n, control, data, before = [], [], [], []
            for packed in batch.column("ids"):
                coded = ranks[np.frombuffer(packed.as_buffer(), kind)]
                for column, value in zip((n, control, data, before), (len(coded), *pack(coded), ahead), strict=True):
                    column.append(value)
                ahead += len(coded)
            columns = [pa.array(n, pa.int32()), pa.array(control, pa.binary()), pa.array(data, pa.binary()), pa.array(before, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n", "control", "data", "ahead"])

    # Coding comes after the sort, so that finding the ranges of doc_id codes nothing.
    ordered = table.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    coded = ordered.mapInArrow(code, "doc_id long, n int, control binary, data binary, ahead long")
    coded.withColumn("part", F.spark_partition_id()).write.parquet(f"{folder}/tokens")


def read_codebook(spark: SparkSession, folder: str) -> np.ndarray:
    return np.array(spark.read.parquet(f"{folder}/codebook").first()[0], "<u4")


def stored_ids(coded: DataFrame, codebook: np.ndarray) -> Column:
    """Packed ids of rows of ``tokens``, decoded."""

    @F.pandas_udf("binary")
    def decode(n: pd.Series, control: pd.Series, data: pd.Series) -> pd.Series:
        rows = zip(control, data, n, strict=True)
        return pd.Series([codebook[unpack(*row)].tobytes() for row in rows], dtype=object)

    return decode(coded["n"], coded["control"], coded["data"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of each stored document; ``start`` counts the ids of all before it.

    Each row is stored with the number of ids before it in its part of the
    table, so only the parts' totals, of which there are few, are added up here.
    """
    tokens = spark.read.parquet(f"{folder}/tokens")
    sums = tokens.groupBy("part").agg(F.sum("n").alias("ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(F.col("part").alias("of"), F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("offset"))
    ids = stored_ids(tokens, read_codebook(spark, folder))
    stored = tokens.select("doc_id", "part", "ahead", F.col("n").cast("long").alias("n_tokens"), ids.alias("ids"))
    return stored.join(F.broadcast(offsets), F.col("part") == F.col("of")).select(
        "doc_id", (F.col("offset") + F.col("ahead")).alias("start"), "n_tokens", "ids"
    )


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
