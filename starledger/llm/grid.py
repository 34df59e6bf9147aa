"""Searching a table of vectors with a stated set of queries, block against block.

Vectors are packed into blocks of bounded size and one vector length where they
are read.  Every block of queries is paired with the number of every candidate
block of the same length and joined with
the block by that number, so no task or broadcast holds more than one block of
each, however large either side grows.  A search function returns the best
candidates of one block for each query; a ranking over those gives the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.session import new_work_path

CANDIDATES = 8192
QUERIES = 1024


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of rows that can be searched.

    Left out are null ids, null or empty vectors, and those with null or
    non-finite components.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select("vec_id", "embedding")


def pack_blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """``ids, values`` with up to ``rows`` vectors of one length each, packed as int64 and float64, without a shuffle.

    A task holds fewer than ``4 * rows`` vectors between batches, of however many lengths.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in chain(batches, [None]):
            if batch is not None:
                lengths = pc.list_value_length(batch.column(1)).to_numpy(zero_copy_only=False)
                for length in np.unique(lengths).tolist():
                    part = batch.filter(pa.array(lengths == length))
                    values = part.column(1).flatten().to_numpy(zero_copy_only=False).astype("<f8")
                    kept.setdefault(length, []).append((part.column(0).to_numpy(zero_copy_only=False), values.reshape(-1, length)))
            sizes = {length: sum(len(ids) for ids, _ in parts) for length, parts in kept.items()}
            everything = batch is None or sum(held % rows for held in sizes.values()) >= 4 * rows
            for length, held in sizes.items():
                if not everything and held < rows:
                    continue
                ids, values = (np.concatenate(part) for part in zip(*kept.pop(length), strict=True))
                full = held if everything else held - held % rows
                cuts = range(0, full, rows)
                yield pa.RecordBatch.from_pydict(
                    {
                        "ids": [ids[a : min(a + rows, full)].tobytes() for a in cuts],
                        "values": [values[a : min(a + rows, full)].tobytes() for a in cuts],
                    }
                )
                if full < held:
                    kept[length] = [(ids[full:], values[full:])]

    return vectors.mapInArrow(pack, "ids binary, values binary")


def unpack_block(ids: bytes, values: bytes) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids, "<i8")
    return numbers, np.frombuffer(values, "<f8").reshape(len(numbers), -1)


Search = Callable[[dict, np.ndarray, np.ndarray], Iterator[tuple[int, np.ndarray, np.ndarray]]]


def block_search(index: DataFrame, queries: DataFrame, search: Search, k: int, score_type: str) -> DataFrame:
    """``query_id, rank, vec_id, score`` with each query's ``k`` best candidates, ties to the smaller id.

    ``index`` has one row for each block of candidates.  ``search`` gets such a
    row and one block of queries, and yields each query's id with the ids and
    scores of its best candidates there.  Queries meet candidates of their own
    length.  Of queries that share an id one is asked.
    """
    dimensions = F.expr("length(values) div length(ids)")
    spark, path = index.sparkSession, new_work_path(index.sparkSession, "vector-index")
    numbered = index.withColumn("block", F.monotonically_increasing_id()).withColumn("dimensions", dimensions)
    numbered.write.mode("overwrite").parquet(f"{path}/index")
    index = spark.read.parquet(f"{path}/index")
    asked = pack_blocks(queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding")), QUERIES)
    asked = asked.select(F.col("ids").alias("query_ids"), F.col("values").alias("query_values"), dimensions.alias("asked_dimensions"))
    # As a range: an equality would send all pairs of one length to one task.
    alike = F.col("asked_dimensions").between(F.col("at_dimensions"), F.col("at_dimensions"))
    everywhere = asked.join(index.select(F.col("block").alias("at"), F.col("dimensions").alias("at_dimensions")), alike)
    pairs = everywhere.drop("asked_dimensions", "at_dimensions").join(index.drop("dimensions"), F.col("at") == F.col("block"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(i)[at].as_py() for i, name in enumerate(batch.schema.names)}
                found = list(search(row, *unpack_block(row["query_ids"], row["query_values"])))
                sizes = [len(ids) for _, ids, _ in found]
                yield pa.RecordBatch.from_pydict(
                    {
                        "query_id": np.repeat(np.array([q for q, _, _ in found], np.int64), sizes),
                        "vec_id": np.concatenate([np.zeros(0, np.int64), *(ids for _, ids, _ in found)]),
                        "score": np.concatenate([np.zeros(0), *(scores for _, _, scores in found)]),
                    }
                )

    best = pairs.mapInArrow(run, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", F.col("score").cast(score_type).alias("score"))
