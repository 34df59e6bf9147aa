"""Periodic runs against a search of every stretch, on texts made up for the test."""

from __future__ import annotations

import random
import time

import numpy as np
from pyspark.sql import functions as F

from starledger.llm import repetition


def plain_runs(words: list, shortest: int, repeats: int) -> list[tuple]:
    """Every maximal stretch of each period, tried one by one."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(shortest, repeats * period):
                found.setdefault((start, length), period)
            start = max(end, start) + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up(rng: random.Random) -> list[int]:
    words = []
    for _ in range(rng.randint(1, 6)):
        passage = [rng.randint(0, rng.choice([1, 2, 5, 50])) for _ in range(rng.randint(1, 9))]
        words += (passage * 12)[: rng.randint(1, 60)]
    return words


def test_runs_equal_an_exhaustive_search():
    rng = random.Random(5)
    for _ in range(1500):
        words = made_up(rng)
        for shortest, repeats in ((24, 3), (6, 3), (2, 2)):
            assert repetition.runs_in(np.array(words), shortest, repeats) == plain_runs(words, shortest, repeats), words


def test_long_repetitive_texts_take_no_quadratic_time():
    rng, begin = random.Random(1), time.perf_counter()
    assert repetition.runs_in(np.zeros(1_000_000, np.int64)) == [(0, 1_000_000, 1)]
    assert repetition.runs_in(np.arange(900_000) % 300_000) == [(0, 900_000, 300_000)]
    repetition.runs_in(np.array([rng.randint(0, 3) for _ in range(100_000)]))
    assert time.perf_counter() - begin < 30


def test_columns(spark):
    again = "please read this " * 10
    texts = [None, "", " \t\n", "one two", f"Dear all, {again}thank you", "x " * 24, "x " * 23, "a b " * 30]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").select("id", repetition.periodic_runs(F.col("text")).alias("found"))
    got = {r["id"]: r for r in rows.select("id", "found.*", repetition.strongest(F.col("found.runs")).alias("best")).collect()}
    assert [got[i]["collapsed"] for i in (0, 1, 2, 3)] == ["", "", "", "one two"]
    assert [tuple(r) for r in got[4]["runs"]] == [(2, 30, 3)] and tuple(got[4]["best"]) == (2, 30, 3)
    assert got[4]["collapsed"] == "Dear all, please read this thank you"
    assert [tuple(r) for r in got[5]["runs"]] == [(0, 24, 1)] and got[5]["collapsed"] == "x"
    assert got[6]["runs"] == [] and got[6]["best"] is None
    assert got[7]["collapsed"] == "a b"
