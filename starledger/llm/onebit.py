"""Approximate nearest neighbours from randomly rotated one-bit codes.

Every vector is rotated by one random rotation and stored as the signs of its
components, with two correction scalars: its length, and how well the signs
align with it.  A query's inner product with the signs, corrected by both,
estimates the true one, with an error that shrinks with the number of
dimensions.  Candidates whose estimate plus error reaches the kth best estimate
minus error are ranked again by their original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.grid import CANDIDATES, block_search, pack_blocks, unpack_block, usable_vectors

# How many standard errors an estimate is given to either side.
ERRORS = 2.0


def rotation(dimensions: int, seed: int = 0) -> np.ndarray:
    """A random rotation: the orthogonal factor of a Gaussian matrix."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))[0]


def encode(values: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, lengths and alignments of non-zero vectors."""
    length = np.linalg.norm(values, axis=1)
    turned = values @ rotation(values.shape[1], seed) / length[:, None]
    return np.packbits(turned > 0, axis=1), length, np.abs(turned).sum(1) / np.sqrt(values.shape[1])


def estimate(queries: np.ndarray, bits: np.ndarray, length: np.ndarray, align: np.ndarray, seed: int = 0):
    """Estimated inner products of each query with each coded vector, and their error bounds."""
    d = queries.shape[1]
    signs = np.unpackbits(bits, axis=1, count=d).astype(np.float32) * 2 - 1
    turned = (queries @ rotation(d, seed)).astype(np.float32)
    guess = turned @ signs.T / np.sqrt(d) * (length / align)
    spread = length * np.sqrt(np.maximum(0, 1 - align**2)) / align / np.sqrt(max(1, d - 1))
    return guess, ERRORS * np.linalg.norm(queries, axis=1)[:, None] * spread


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, seed: int = 0) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query ``k`` vectors of large inner product.

    Both tables have ``vec_id`` and ``embedding``; vectors of equal length are compared.  Every vector is indexed and
    none is trained on.  Scores are exact; a true neighbour is missed only where
    its estimate errs by more than its bound.  Vectors that are null, zero or
    hold null or non-finite components take no part.
    """

    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, values in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                bits, length, align = encode(unpack_block(ids, values)[1], seed)
                row = {"ids": ids, "values": values, "bits": bits.tobytes(), "length": length.tobytes(), "align": align.tobytes()}
                yield pa.RecordBatch.from_pylist([row])

    def search(block: dict, query_ids: np.ndarray, asked: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        ids, values = unpack_block(block["ids"], block["values"])
        bits = np.frombuffer(block["bits"], np.uint8).reshape(len(ids), -1)
        guess, error = estimate(asked, bits, np.frombuffer(block["length"]), np.frombuffer(block["align"]), seed)
        for own, query, mid, wide in zip(query_ids.tolist(), asked, guess, error, strict=True):
            others = ids != own
            sure = np.where(others, mid - wide, -np.inf)
            limit = np.partition(sure, -k)[-k] if len(sure) > k else -np.inf
            chosen = np.flatnonzero(others & (mid + wide >= limit))
            scores = values[chosen] @ query
            top = np.lexsort((ids[chosen], -scores))[:k]
            yield own, ids[chosen[top]], scores[top]

    nonzero = lambda rows: usable_vectors(rows).where(F.exists("embedding", lambda x: x != 0))
    index = pack_blocks(nonzero(vectors), CANDIDATES).mapInArrow(
        add_codes, "ids binary, values binary, bits binary, length binary, align binary"
    )
    return block_search(index, nonzero(queries), search, k, "double")
