"""Vector searches against brute force, with ties, repeats and unusable vectors."""

from __future__ import annotations

import numpy as np
import pytest

from starledger.llm import grid, onebit, vafile

SCHEMA = "vec_id long, embedding array<float>, score string"


def made_up(n: int, d: int, seed: int = 0) -> list[tuple]:
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((8, d))
    rows = centres[rng.integers(0, 8, n)] + 0.5 * rng.standard_normal((n, d))
    rows[n // 3 : n // 2] = rows[0]  # many copies of one vector
    return [(i, row.astype(np.float32).tolist(), "x") for i, row in enumerate(rows)]


ODD = [(9001, None, "x"), (9002, [], "x"), (9003, [float("nan")] * 16, "x"), (9004, [None] * 16, "x"), (9005, [1.0], "x"), (None, [1.0] * 16, "x")]


def brute(rows, queries, k):
    ids, values = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float32).astype(float)
    best = {}
    for q in queries:
        scores = values @ values[q]
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:k]
        best[q] = [(int(ids[i]), scores[i]) for i in order]
    return best


def found(frame):
    result = {}
    for r in frame.orderBy("query_id", "rank").collect():
        result.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(result[r["query_id"]])
    return result


def test_exact_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(grid, "QUERIES", 7)
    rows = [(i, np.floor(np.array(v) * 256).tolist(), s) for i, v, s in made_up(900, 16)]
    vectors = spark.createDataFrame([*rows, *ODD], SCHEMA).repartition(3)
    index = vafile.index_vectors(grid.usable_vectors(vectors), rows=100)
    assert index.count() >= 9
    assert found(vafile.exact_top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)) == brute(rows, range(0, 900, 50), 5)


def test_one_bit_codes_find_most_neighbours(spark):
    rows = made_up(3000, 16, 1)
    vectors = spark.createDataFrame([*rows, (9006, [0.0] * 16, "x"), *ODD], SCHEMA)
    mine = found(onebit.nearest(vectors, vectors.where("vec_id % 20 = 0 and vec_id < 3000"), 20))
    truth = brute(rows, range(0, 3000, 20), 20)
    hits = sum(len({i for i, _ in mine[q]} & {i for i, _ in truth[q]}) for q in truth)
    assert hits >= 0.95 * 20 * len(truth)
    values = {i: np.array(v, np.float32).astype(float) for i, v, _ in rows}
    assert all(score == pytest.approx(values[q] @ values[i], abs=1e-12) for q in mine for i, score in mine[q])


def test_fewer_candidates_than_asked_for(spark):
    vectors = spark.createDataFrame([(0, [1.0, 2.0], "x"), (1, [2.0, 1.0], "x")], SCHEMA)
    assert found(vafile.exact_top_k(vectors, vectors, 5)) == {0: [(1, 4.0)], 1: [(0, 4.0)]}
    assert found(onebit.nearest(vectors, vectors, 5)) == {0: [(1, 4.0)], 1: [(0, 4.0)]}


@pytest.mark.parametrize("search", [vafile.exact_top_k, onebit.nearest])
def test_vectors_meet_those_of_their_own_length(spark, search):
    rows = [(10 * d + i, [float(i + 1)] * d, "x") for d in range(1, 8) for i in range(2 + d % 2)]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(2)
    expected = {}
    for q, query, _ in rows:
        scores = [(i, sum(a * b for a, b in zip(query, v, strict=True))) for i, v, _ in rows if len(v) == len(query) and i != q]
        expected[q] = sorted(scores, key=lambda s: -s[1])
    assert found(search(vectors, vectors, 5)) == expected


def test_blocks_stay_small_with_many_lengths(spark):
    rows = [(i, [1.0] * (1 + i % 40), "x") for i in range(2000)]
    blocks = grid.pack_blocks(grid.usable_vectors(spark.createDataFrame(rows, SCHEMA)), 3).collect()
    assert sorted(i for b in blocks for i in grid.unpack_block(b["ids"], b["values"])[0].tolist()) == list(range(2000))
    assert all(len(b["ids"]) <= 24 and len(b["values"]) % len(b["ids"]) == 0 for b in blocks)


@pytest.mark.parametrize("search", [vafile.exact_top_k, onebit.nearest])
def test_empty_tables(spark, search):
    empty = spark.createDataFrame([], SCHEMA)
    assert search(empty, empty, 5).count() == 0
    assert search(spark.createDataFrame(ODD, SCHEMA).where("vec_id > 9001 and vec_id < 9005"), empty, 5).count() == 0
