"""Byte-level BPE as a tree reduction over pieces of a text.

A text is encoded by halves: each half down to short leaves, then neighbours
are joined.  Joining keeps the tokens on both sides and encodes again only a
window around the seam.  The window grows until it starts and ends where a
non-space character meets a space.  No match of the split pattern spans such a
place and none looks back over it, so the tokens outside the window are those
of the whole text, whatever lies across the seam.  Decoding joins the bytes of
the leaves up the same kind of tree.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 2048
LEAF_IDS = 8192
SEAM_CHARS = 64

# A place no token of the split pattern spans: a non-space before a space.
SEAM = re.compile(r"(?<=\S)(?=\s)")


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The rank file's content, read by Spark so that any file system will do.

    It is as large as the vocabulary, about a megabyte, and travels with the tasks.
    """
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


@functools.lru_cache(maxsize=4)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoder for a rank file's content, built once in each Python process."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def _join(encode: Callable[[str], list[int]], text: str, left: list[int], middle: int, right: list[int]) -> list[int]:
    """Token ids of ``text`` from those of its parts before and after ``middle``."""
    reach = SEAM_CHARS
    while True:
        low, high = max(0, middle - reach), min(len(text), middle + reach)
        start = next((m.start() for m in SEAM.finditer(text, low, middle) if m.start() > low), None)
        end = next((m.start() for m in SEAM.finditer(text, middle, high) if m.start() > middle), None)
        start, end = 0 if low == 0 else start, len(text) if high == len(text) else end
        if start is not None and end is not None:
            break
        reach *= 2
    kept = len(left) - len(encode(text[start:middle]))
    dropped = len(encode(text[middle:end]))
    return left[:kept] + encode(text[start:end]) + right[dropped:]


def encode_text(encode: Callable[[str], list[int]], text: str, leaf: int = LEAF_CHARS) -> list[int]:
    """Ids of ``text``: leaves by ``encode``, joined pairwise up a balanced tree."""
    if len(text) <= leaf:
        return encode(text)
    middle = len(text) // 2
    left = encode_text(encode, text[:middle], leaf)
    right = encode_text(encode, text[middle:], leaf)
    return _join(encode, text, left, middle, right)


def decode_ids(decode: Callable[[list[int]], bytes], ids: list[int], leaf: int = LEAF_IDS) -> bytes:
    """Bytes of ``ids``, concatenated up a balanced tree."""
    if len(ids) <= leaf:
        return decode(ids)
    middle = len(ids) // 2
    return decode_ids(decode, ids[:middle], leaf) + decode_ids(decode, ids[middle:], leaf)


def bpe_encode(text: Column, ranks: bytes) -> Column:
    """Token ids of a text column, packed as little-endian unsigned 32-bit integers.

    Special tokens' strings are ordinary text.  A null or empty text gives an
    empty value.
    """

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        leaf = encoding(ranks).encode_ordinary
        for texts in batches:
            yield pd.Series([np.array(encode_text(leaf, t or ""), "<u4").tobytes() for t in texts], dtype=object)

    return encode(text)


def bpe_decode(ids: Column, ranks: bytes) -> Column:
    """The bytes that packed token ids stand for; null ids give an empty value."""

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        leaf = encoding(ranks).decode_bytes
        for packed in batches:
            yield pd.Series([decode_ids(leaf, np.frombuffer(p or b"", "<u4").tolist()) for p in packed], dtype=object)

    return decode(ids)


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
