"""Exact top-k inner products with vector-approximation files.

Each dimension's range is cut into 256 cells, and a vector is approximated by
its cells' numbers.  From the cells alone follows a bound that no inner product
with the vector can exceed.  A search scans the cells, then reads exact vectors
from the most promising bound on, until the kth best score found is above every
bound left: from there on nothing can enter the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.grid import CANDIDATES, block_search, pack_blocks, unpack_block, usable_vectors

LEVELS = 256


def approximate(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cell numbers of each component, and each dimension's lowest value and cell width."""
    low = values.min(0)
    width = np.maximum((values.max(0) - low) / (LEVELS - 1), np.finfo(np.float64).tiny)
    return np.floor((values - low) / width).clip(0, LEVELS - 1).astype(np.uint8), low, width


def upper_bounds(queries: np.ndarray, cells: np.ndarray, low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """For each query and candidate, a number that their inner product can't exceed.

    A component lies between its cell's two edges; the edge that counts is the
    upper one where the query is positive, else the lower.  A small margin
    covers rounding.
    """
    edges = queries @ low + np.maximum(queries, 0) @ width
    bounds = (queries * width) @ cells.T.astype(np.float64) + edges[:, None]
    return bounds + 1e-9 * (1 + np.abs(bounds))


def certain_best(query: np.ndarray, own: int, ids: np.ndarray, values: np.ndarray, bounds: np.ndarray, k: int):
    """Ids and scores of the ``k`` best candidates, reading exact vectors by falling bound.

    Ties go to the smaller id.  The row with the query's own id is no candidate.
    """
    order = np.argsort(-bounds, kind="stable")
    best_ids, best, read, step = ids[:0], np.zeros(0), 0, 4 * k + 1
    while read < len(order) and (len(best) < k or best[-1] <= bounds[order[read]]):
        now = order[read : read + step]
        now = now[ids[now] != own]
        found, scores = np.concatenate([best_ids, ids[now]]), np.concatenate([best, values[now] @ query])
        top = np.lexsort((found, -scores))[:k]
        best_ids, best, read, step = found[top], scores[top], read + step, step * 2
    return best_ids, best


def index_vectors(vectors: DataFrame, rows: int = CANDIDATES) -> DataFrame:
    """The approximation file: for each block its cells and their grid beside the exact vectors."""

    def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, values in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                cells, low, width = approximate(unpack_block(ids, values)[1])
                row = {"ids": ids, "values": values, "cells": cells.tobytes(), "low": low.tobytes(), "width": width.tobytes()}
                yield pa.RecordBatch.from_pylist([row])

    return pack_blocks(vectors, rows).mapInArrow(add_cells, "ids binary, values binary, cells binary, low binary, width binary")


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` largest inner products over all other vectors.

    Both tables have ``vec_id`` and ``embedding``; vectors of equal length are compared.  Scores are doubles; integer
    components give exact scores up to 2**53.  Vectors that are null, empty or
    hold null or non-finite components take no part.
    """

    def search(block: dict, query_ids: np.ndarray, asked: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        ids, values = unpack_block(block["ids"], block["values"])
        cells = np.frombuffer(block["cells"], np.uint8).reshape(values.shape)
        bounds = upper_bounds(asked, cells, np.frombuffer(block["low"]), np.frombuffer(block["width"]))
        for own, query, row in zip(query_ids.tolist(), asked, bounds, strict=True):
            yield own, *certain_best(query, own, ids, values, row, k)

    return block_search(index_vectors(usable_vectors(vectors)), usable_vectors(queries), search, k, "double")


def scaled_to_integers(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, embedding`` with each component x as ``floor(scale * x)``; null and non-finite ones become null."""

    def whole(x):
        x = x.cast("double")
        return F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(x * scale).cast("double"))

    return vectors.select("vec_id", F.transform("embedding", whole).alias("embedding"))
