"""Similarity join of documents on the Jaccard similarity of their word n-grams.

MinHash signatures are cut into bands.  Two texts whose signatures agree in a
whole band are candidates; the numbers of bands and of rows in a band follow
from the wanted recall at the threshold.  Candidates are verified on their full
sets of n-grams, so a reported link is always right.

Equal texts form a class, and only one text of each class is compared, so a
text with a million copies costs as much as one without.  Pairs are never
written out.  Texts tied together by equal bands are brought to one place, in
blocks of bounded size if there are many, and compared there; what leaves is
one row for each text, with its number of links and the smallest text that they
lead to.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.components import connected_components
from starledger.llm.prefilter import likely_in
from starledger.session import new_work_path

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9999
# Two texts of this similarity should seldom become candidates.
UNLIKE, UNLIKE_RATE = 0.3, 0.1
CACHED_WORDS = 1_000_000
TEXTS_AT_ONCE = 256
# Texts compared with each other at once, and n-grams in one step of it.
BLOCK = 512
COLUMNS = 4096


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL) -> tuple[int, int]:
    """(bands, rows): the fewest hash functions that find pairs at ``similarity`` with ``recall``.

    Rows are added until dissimilar texts agree in a band at most
    ``UNLIKE_RATE`` of the time.
    """
    for rows in range(1, 33):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)) if similarity < 1 else 1
        if 1 - (1 - UNLIKE**rows) ** bands <= UNLIKE_RATE or UNLIKE >= similarity:
            return bands, rows
    raise ValueError("no banding separates the threshold from dissimilar texts")


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that sums of them behave like hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Hashes the word n-grams of texts; words are white-space-delimited, in lower case."""

    def __init__(self, n: int) -> None:
        self.n = n
        self.weights = _mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
        self.known: dict[str, int] = {}

    def hashes(self, text: str) -> np.ndarray:
        """One 64-bit hash for each n-gram in order; a shorter text is one n-gram, an empty one has none."""
        words, known = text.lower().split(), self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = xxhash.xxh3_64_intdigest(word)
        ids = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        grams = max(min(1, len(ids)), len(ids) - self.n + 1)
        total = np.full(grams, min(len(ids), self.n), np.uint64)
        for i, weight in enumerate(self.weights[: len(ids)]):
            total += ids[i : i + grams] * weight
        return _mix(total)


def signature_bands(text: Column, n: int, bands: int, rows: int, seed: int = 0) -> Column:
    """One hash for each band of a text's MinHash signature, distinct between bands; empty for a text without words."""

    @F.pandas_udf("array<long>")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        draw = np.random.default_rng(seed)
        factors = draw.integers(1, 2**63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
        folds = _mix(draw.integers(1, 2**63, (bands, rows), np.uint64)) | np.uint64(1)
        shingler = Shingler(n)
        for texts in batches:
            found: list[np.ndarray] = []
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                grams = [shingler.hashes(t or "") for t in texts[at : at + TEXTS_AT_ONCE]]
                sizes = np.array([len(g) for g in grams])
                filled = np.flatnonzero(sizes)
                result = [np.zeros(0, np.int64)] * len(grams)
                if len(filled):
                    starts = np.concatenate([[0], np.cumsum(sizes[filled])[:-1]])
                    every = np.concatenate(grams)
                    least = np.stack([np.minimum.reduceat(every * f, starts) for f in factors], 1)
                    keys = _mix((_mix(least).reshape(len(filled), bands, rows) * folds).sum(2) + np.arange(bands, dtype=np.uint64))
                    for i, row in zip(filled, keys.view(np.int64), strict=True):
                        result[i] = row
                found += result
            yield pd.Series(found, dtype=object)

    return sign(text)


def _text_key() -> Column:
    """What equal texts share; null for a text without words."""
    return F.when(F.col("text").rlike(r"\S"), F.unhex(F.md5("text")))


def ngram_set(text: Column, n: int) -> Column:
    """The distinct n-gram hashes of a text, packed as unsigned 64-bit integers."""

    @F.pandas_udf("binary")
    def grams(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        shingler = Shingler(n)
        for texts in batches:
            yield pd.Series([np.unique(shingler.hashes(t or "")).tobytes() for t in texts], dtype=object)

    return grams(text)


def _candidate_groups(classes: DataFrame) -> DataFrame:
    """``node, component``: classes connected by equal bands, directly or through others.

    Each member of a bucket is tied to the bucket's smallest key, so a bucket
    gives as many edges as it has members.
    """
    banded = classes.select("key", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("key").alias("least"), F.count("*").alias("n")).where("n > 1")
    edges = banded.join(shared.select("band", "least"), "band").where("key != least")
    return connected_components(edges.select("key", "least").distinct())


def _cells(groups: DataFrame) -> DataFrame:
    """``node, component, first, second, block`` for each pair of blocks that a member takes part in.

    A group of up to ``BLOCK`` members is one block.  A larger one is cut into
    blocks by key, and every two blocks meet in a cell of their own, so no task
    holds more than two blocks and every pair of members meets once.
    """
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = groups.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return placed.withColumn("other", other).select(
        "node", "component", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "block"
    )


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets share, from a 0/1 matrix of the elements that several sets hold."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times[column] > 1
    owners, column = owners[common], (np.cumsum(times > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    owners, column = owners[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [low, low + COLUMNS])
        held = np.zeros((len(sets), COLUMNS), np.float32)
        held[owners[a:b], column[a:b] - low] = 1
        shared += held @ held.T
    return shared


def _verified(members: list[dict], similarity: float) -> Iterator[tuple[bytes, bytes, int]]:
    """(key, smallest key reached by links, linked rows) of each member of a cell that has a link there."""
    grams = [np.frombuffer(m["grams"], np.uint64) for m in members]
    sizes, copies = np.array([len(g) for g in grams]), np.array([m["copies"] for m in members])
    shared, blocks = overlaps(grams), np.array([m["block"] for m in members])
    near = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-9
    # Where two blocks meet, pairs within either are left to that block's own cell.
    near &= (blocks[:, None] != blocks) | (members[0]["first"] == members[0]["second"])
    np.fill_diagonal(near, False)
    rank = np.argsort(np.argsort([m["key"] for m in members]))
    reached, before = rank.copy(), None
    while before is None or (before != reached).any():
        before = reached
        reached = np.minimum(reached, np.where(near, reached, len(members)).min(1))
    by_rank = np.argsort(rank)
    for i in np.flatnonzero(near.any(1)):
        yield members[i]["key"], members[by_rank[reached[i]]]["key"], int(copies[near[i]].sum())


def _verify_cells(rows: DataFrame, similarity: float) -> DataFrame:
    """``key, root, linked`` from the members of every cell, sorted so that a cell's rows follow each other."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (row for batch in batches for row in batch.to_pylist())
        for _, cell in groupby(members, key=lambda m: (m["component"], m["first"], m["second"])):
            held = list({m["key"]: m for m in cell}.values())  # rows may repeat an id and its text
            if len(held) > 1 and (found := list(_verified(held, similarity))):
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found, strict=True)], ["key", "root", "linked"])

    cell = ["component", "first", "second"]
    return rows.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(verify, "key binary, root binary, linked long")


def _grouped_rows(docs: DataFrame, n: int, similarity: float, recall: float) -> DataFrame:
    """``doc_id, key, group, class_id, links`` for each row; key and group are null for a text without words."""
    spark, path = docs.sparkSession, new_work_path(docs.sparkSession, "ngram-join")

    def stored(name: str, frame: DataFrame) -> DataFrame:
        frame.write.mode("overwrite").parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    signature = signature_bands(F.col("text"), n, *choose_bands(similarity, recall))
    signed = stored("signed", docs.select("doc_id", _text_key().alias("key"), signature.alias("bands")))
    one = [F.first("bands").alias("bands"), F.count("*").alias("copies"), F.min("doc_id").alias("least")]
    classes = stored("classes", signed.where(F.col("key").isNotNull()).groupBy("key").agg(*one))

    # Only texts that have a candidate are read again, one of each class.
    cells = _cells(_candidate_groups(classes)).withColumnRenamed("node", "key")
    wanted = stored("wanted", cells.groupBy("key").agg(F.collect_list(F.struct("component", "first", "second", "block")).alias("cells")))
    wanted = stored("held", wanted.join(classes.select("key", "copies", "least"), "key"))
    likely = likely_in(docs.select("doc_id", "text"), wanted.select(F.col("least").alias("doc_id")), "doc_id")
    texts = likely.select("doc_id", _text_key().alias("text_key"), "text").join(
        wanted, F.col("doc_id").eqNullSafe(F.col("least")) & (F.col("text_key") == F.col("key"))
    )
    grams = texts.select("key", "copies", "cells", ngram_set(F.col("text"), n).alias("grams"))
    members = grams.select("key", "copies", "grams", F.explode("cells").alias("cell")).select("key", "copies", "grams", "cell.*")
    links = stored("links", _verify_cells(members, similarity))

    linked = links.groupBy("key").agg(F.sum("linked").alias("linked"))
    groups = connected_components(links.select("key", "root"))
    named = groups.join(classes.select(F.col("key").alias("node"), "least"), "node")
    names = named.groupBy("component").agg(F.min("least").alias("class_id"))
    grouped = groups.join(names, "component").join(linked.withColumnRenamed("key", "node"), "node")
    known = classes.join(grouped, F.col("key") == F.col("node"), "left").select(
        F.col("key").alias("of"),
        F.coalesce("component", "key").alias("group"),
        F.coalesce("class_id", "least").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("links"),
    )
    return signed.select("doc_id", "key").join(known, F.col("key") == F.col("of"), "left").select(
        "doc_id", "key", "group", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")
    )


def similarity_classes(docs: DataFrame, n: int = WORDS, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``doc_id, class_id, links`` for each row of ``docs``.

    ``links`` counts the other rows whose n-gram sets have at least the given
    Jaccard similarity with the row's own.  Rows connected by links share
    ``class_id``, the smallest ``doc_id`` among them.  A text without words, and
    a null one, has no links and is its own class.
    """
    return _grouped_rows(docs, n, similarity, recall).select("doc_id", "class_id", "links")


def one_of_each_class(docs: DataFrame, n: int = WORDS, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``docs`` with one row of each class of similar texts: the one with the smallest ``doc_id``.

    Rows without words are all kept.
    """
    spark, path = docs.sparkSession, new_work_path(docs.sparkSession, "ngram-join")
    rows = _grouped_rows(docs, n, similarity, recall).where(F.col("key").isNotNull())
    first = rows.groupBy("group").agg(F.min(F.struct("doc_id", "key")).alias("kept")).select("kept.*")
    # An id and text that occur in several rows are one document.
    times = rows.groupBy("doc_id", "key").agg(F.count("*").alias("times"))
    same = first["doc_id"].eqNullSafe(times["doc_id"]) & (first["key"] == times["key"])
    first.join(times, same).select(first["doc_id"].alias("of"), first["key"], "times").write.mode("overwrite").parquet(f"{path}/kept")
    kept = spark.read.parquet(f"{path}/kept")

    held = docs.select(F.struct("*").alias("doc"), _text_key().alias("text_key"))
    found = held.join(kept, F.col("doc.doc_id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("key")))
    repeated = found.where("times > 1").dropDuplicates(["of", "key"])
    wordless = held.where(F.col("text_key").isNull())
    return found.where("times = 1").select("doc.*").union(repeated.select("doc.*")).union(wordless.select("doc.*"))
