"""Periodic runs of words: stretches that repeat one passage three times or more.

A word of a run that repeats its passage three times occurs three times itself.
So words that occur less often in a stretch can't belong to a run there and
split it.  The pieces are counted again, each on its own, until none has a rare
word left; ordinary prose has no piece left by then.  What survives is scanned
lag by lag for words that equal the word one lag on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SHORTEST = 24
REPEATS = 3
RUN_TYPE = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def dense_stretches(words: np.ndarray, shortest: int, repeats: int) -> Iterator[tuple[int, np.ndarray]]:
    """``start, words`` of the stretches in which every word occurs ``repeats`` times or more."""
    open_stretches = [(0, words)]
    while open_stretches:
        start, part = open_stretches.pop()
        _, which, counts = np.unique(part, return_inverse=True, return_counts=True)
        rare = np.flatnonzero(counts[which] < repeats)
        if len(rare) == 0 and len(part) >= shortest:
            yield start, part
            continue
        begins, ends = np.append(0, rare + 1), np.append(rare, len(part))
        long_enough = ends - begins >= shortest
        for a, b in zip(begins[long_enough].tolist(), ends[long_enough].tolist(), strict=True):
            open_stretches.append((start + a, part[a:b]))


def equal_from_start(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements two arrays of one length share before they first differ."""
    at, step = 0, 32
    while at < len(a):
        differ = a[at : at + step] != b[at : at + step]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 2
    return len(a)


def runs_in(words: np.ndarray, shortest: int = SHORTEST, repeats: int = REPEATS) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run in an array of word numbers, by start and then period.

    A run has the smallest period that fits it, at least ``shortest`` words and
    ``repeats`` periods, and no neighbour that keeps the period.

    For each lag only every so-manieth word is compared, as far apart as the
    shortest run allows, and a match is then followed both ways.  Lags run
    upwards, so a run is first met with its smallest period.
    """
    found: list[tuple[int, int, int]] = []
    for offset, part in dense_stretches(words, shortest, repeats):
        size, met = len(part), set()
        # The end and period of the last run found at each word, to pass over multiples of its period.
        run_end, run_period = np.zeros(size, np.int64), np.ones(size, np.int64)
        for lag in range(1, size // repeats + 1):
            step = max(shortest, repeats * lag) - lag
            at = np.arange(step - 1, size - lag, step)
            at = at[part[at] == part[at + lag]]
            at = at[(at + lag >= run_end[at]) | (lag % run_period[at] != 0)]
            followed = 0
            for i in at.tolist():
                if i < followed:
                    continue
                followed = i + equal_from_start(part[i:-lag], part[i + lag :])
                start = i - equal_from_start(part[:i][::-1], part[lag : i + lag][::-1])
                end = followed + lag
                if end - start >= max(shortest, repeats * lag) and (start, end) not in met:
                    met.add((start, end))
                    run_end[start:end], run_period[start:end] = end, lag
                    found.append((offset + start, end - start, lag))
    return sorted(found, key=lambda run: (run[0], run[2]))


def scan(text: str | None) -> tuple[list[dict], str]:
    """The runs of a text, and its words without the repeats, joined by one space."""
    words = WORD.findall(text or "")
    numbers: dict[str, int] = {}
    runs = runs_in(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)) if len(words) >= SHORTEST else []
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return [{"start": s, "length": n, "period": p} for s, n, p in runs], " ".join(words)


def periodic_runs(text: Column) -> Column:
    """``struct<runs, collapsed>`` of a text column.

    Words are whatever stands between ASCII white space, numbered from 0.
    ``runs`` is ordered by start and then period; runs may overlap.
    ``collapsed`` has the text's words without those that repeat an earlier
    period of a run.  A null or empty text has no runs and collapses to ''.
    """

    @F.pandas_udf(RUN_TYPE)
    def find(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([scan(t) for t in texts], columns=["runs", "collapsed"])

    return find(text)


def strongest(runs: Column) -> Column:
    """The run that repeats most often for its length; of equals the first. Null without runs."""

    def better(best: Column, run: Column) -> Column:
        # Whole numbers, so that equal ratios are equal.
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"), better)
