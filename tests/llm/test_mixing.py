"""Source mixing against an iterative water-filling in plain Python."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from starledger.llm import mixing


def poured(sizes: dict, weights: tuple, share: float, epochs: float) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_sources, target = share * sum(sizes.values()), set(sizes), {}
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        over = {s for s in open_sources if left * weight[s] / total > epochs * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in open_sources}
        target |= {s: epochs * sizes[s] for s in over}
        left -= sum(target[s] for s in over)
        open_sources -= over
    return target


def documents(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    sources = [None, "", "a", "b", "B", "é", "hot", "hot", "hot", "hot"]
    return [(i, " ".join("w" * rng.randint(1, 3) for _ in range(rng.randint(0, 40))), rng.choice(sources), 5) for i in range(800)]


SCHEMA = "doc_id long, text string, source string, size int"


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_targets_and_taken_words(spark, seed):
    rows = documents(seed)
    docs = spark.createDataFrame(rows, SCHEMA)
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len(text.split())
    result = mixing.mix(docs).collect()
    assert len(result) == len(rows)
    wanted = poured(sizes, (3, 1, 2), 1.5, 2.0)
    for r in result:
        assert r["size"] == len(r["doc"]["text"].split()) and 0 <= r["taken"] <= 2 * r["size"]
        assert r["source_size"] == sizes[r["doc"]["source"]]
        assert r["target"] == pytest.approx(wanted[r["doc"]["source"]])
        taken[r["doc"]["source"]] += r["taken"]
    assert all(abs(taken[s] - wanted[s]) <= 1 for s in sizes)
    again = mixing.mix(docs.repartition(3)).collect()
    assert {r["doc"]["doc_id"]: r["taken"] for r in again} == {r["doc"]["doc_id"]: r["taken"] for r in result}


def test_mixed_documents_hold_the_taken_words(spark):
    docs = spark.createDataFrame(documents(4), SCHEMA)
    taken = {r["doc"]["doc_id"]: r["taken"] for r in mixing.mix(docs).collect()}
    words = defaultdict(int)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    for row in mixed.collect():
        words[row["doc_id"]] += len(row["text"].split())
    assert words == {i: n for i, n in taken.items() if n}


def test_repeated_null_and_empty_rows(spark):
    rows = [(1, "a b c", "s", 1)] * 4 + [(None, None, None, 1), (2, "", "t", 1), (3, " \t", "t", 1)]
    result = mixing.mix(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sum(r["taken"] for r in result) == 18 and len(result) == 7
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0
