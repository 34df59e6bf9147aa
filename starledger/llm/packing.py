"""Packing tokenised documents into sequences of a fixed length, almost without gaps.

A document longer than a sequence is cut into full sequences and a rest; no
other is cut.  Pieces are placed by the sum-of-squares rule: of all open
sequences that have room, and a new one, take the one after which the squared
numbers of open sequences with equal gaps add up to the least.  That keeps gaps
of many sizes at hand, so later pieces find one that they fill.

The rule only needs lengths.  They are dealt at random into groups of bounded
size, each packed by one task from the longest piece to the shortest, and the
token ids follow by a join.  A group leaves about one sequence partly empty.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starledger.llm.pieces import id_type, token_ids
from starledger.session import new_work_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096
GROUP_PIECES = 8192


def place(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, placed in the given order.

    Lengths lie between 1 and ``room``.
    """
    open_bins: list[list[int]] = [[] for _ in range(room + 1)]
    count = np.zeros(room + 1, np.int64)
    numbers, offsets, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i, length in enumerate(lengths.tolist()):
        # By the gap before placing, from ``length`` to ``room``; a gap of ``room`` is a new sequence.
        before, after = count[length:], count[: room + 1 - length]
        change = 2 * (after - before) + 2
        change[0] -= 1
        change[before == 0] = np.iinfo(np.int64).max
        change[-1] = 2 * after[-1] + 1 if length < room else 0
        gap = length + int(change.argmin())
        if gap == room:
            number, used = used, used + 1
        else:
            number = open_bins[gap].pop()
            count[gap] -= 1
        if gap > length:
            open_bins[gap - length].append(number)
            count[gap - length] += 1
        numbers[i], offsets[i] = number, room - gap
    return numbers, offsets


def pack_lengths(pieces: DataFrame, room: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``row, piece, sequence_id, offset`` for rows of ``row, piece, length``; the pair names a piece."""
    groups = pieces.count() // group_pieces + 1

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        # A fixed order, so that a task that runs again places every piece as before.
        group = group.sort_values(["length", "row", "piece"], ascending=[False, True, True])
        numbers, offsets = place(group["length"].to_numpy(), room)
        return group[["row", "piece"]].assign(sequence_id=numbers * groups + group["group"].iloc[0], offset=offsets)

    dealt = pieces.select("row", "piece", "length", F.pmod(F.xxhash64("row", "piece"), F.lit(groups)).alias("group"))
    return dealt.groupBy("group").applyInPandas(pack, "row long, piece int, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = END_ID, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, ids, sequence_id, offset`` for every piece of every document.

    ``start`` counts the document's ids before the piece, ``offset`` those before
    it in its sequence, without gaps from 0.  ``ids`` are packed in the
    tokenizer's ``id_type``.  A null or empty text has the end id alone.  Rows
    that share a ``doc_id`` are packed apart.  Only ``doc_id`` and ``text`` are read.
    """
    spark, path = docs.sparkSession, new_work_path(docs.sparkSession, "token-pieces")
    width = np.dtype(id_type(Tokenizer.from_str(tokenizer))).itemsize
    coded = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), token_ids(F.col("text"), tokenizer, end_id).alias("all"))
    first = F.sequence(F.lit(0), (F.length("all") / width).cast("int") - 1, F.lit(room))
    cut = coded.select("doc_id", "row", "all", F.posexplode(first).alias("piece", "start"))
    ids = F.substring("all", F.col("start") * width + 1, F.lit(room * width))
    stored = cut.select("doc_id", "row", "piece", F.col("start").cast("long").alias("start"), ids.alias("ids"))
    stored.write.mode("overwrite").option("compression", "zstd").parquet(path)
    pieces = spark.read.parquet(path).withColumn("length", (F.length("ids") / width).cast("long"))
    placed = pieces.join(pack_lengths(pieces, room), ["row", "piece"])
    return placed.select("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
