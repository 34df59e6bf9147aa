"""Packed sequences: whole, gapless, close to the fewest possible; ids as the tokenizer library gives them.

All texts are made up for the test.
"""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starledger.llm import packing
from starledger.llm.pieces import read_tokenizer

PARTS = ["'re", "'", "r", " ", "  ", "\n", "word", "Été", "12", "!!", "中文", "<|endoftext|>", "\x1c", "\x85", "\xa0", "İ", "Σ", "é", "½", "²", "_", "N'T", "'ll", "​", "\x00"]


def made_up(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 40))) for _ in range(n)]


def library(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_few_sequences_are_needed():
    rng = random.Random(2)
    mostly_short = [min(1000, int(rng.lognormvariate(5, 1)) + 1) for _ in range(4000)]
    for lengths in (mostly_short, [600] * 50, [1000, 1, 999], []):
        ordered = np.array(sorted(lengths, reverse=True), np.int64)
        numbers, offsets = packing.place(ordered, 1000)
        used = defaultdict(int)
        for length, number, offset in zip(ordered.tolist(), numbers.tolist(), offsets.tolist(), strict=True):
            assert offset == used[number]
            used[number] += length
        assert max(used.values(), default=0) <= 1000
        least = max(-(-sum(lengths) // 1000), sum(length > 500 for length in lengths))
        assert len(used) <= least * 1.01 + 1


def test_documents_are_packed_whole(spark):
    path = packing.default_tokenizer_path()
    texts = [None, "", *made_up(300, 3), "one two three " * 100]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(2, texts[2], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(3)
    packed = packing.pack_documents(docs, read_tokenizer(spark, path), room=64).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for r in packed:
        ids = np.frombuffer(r["ids"], "<u2").tolist()
        assert len(ids) == r["length"]
        by_document[r["doc_id"]].append((r["piece"], r["start"], ids))
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    tokenizer = library(path)
    for i, text in enumerate(texts):
        whole = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        cut = [(n, start, whole[start : start + 64]) for n, start in enumerate(range(0, len(whole), 64))]
        assert sorted(by_document[i]) == sorted(cut * (2 if i == 2 else 1))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, read_tokenizer(spark, packing.default_tokenizer_path())).count() == 0


def test_placing_does_not_depend_on_order(spark):
    rows = spark.range(3000).select(F.col("id").alias("row"), F.lit(0).alias("piece"), (F.col("id") * 37 % 90 + 1).alias("length"))
    first = packing.pack_lengths(rows, 100, 500).collect()
    assert sorted(first) == sorted(packing.pack_lengths(rows.repartition(7), 100, 500).collect())
