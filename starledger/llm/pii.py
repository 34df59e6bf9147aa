"""Personal data by patterns, and by contexts learned from what the patterns find.

Addresses, phone and card numbers with a fixed form are found by regular
expressions.  They are also the seeds of a bootstrap: the words in front of
them are candidate patterns, other number-like words behind the same patterns
are candidate instances, whatever their form, and a pattern and its instances
vouch for each other over a few rounds.  Patterns that end with a high score
then reveal identifiers that no expression describes.

Everything is a DataFrame operation.  Spark has no function for the positions
of all matches, so each expression is run as "shortest gap, then match": the
lengths of gaps and matches add up to the offsets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.session import new_work_path

KINDS = ("email", "ip", "card", "phone")
FOUND_KIND = "context"
RANKED = "struct<start: int, rank: int, end: int>"
PLACED = "struct<start: int, end: int, pattern: string, instance: bigint>"

# The same matches as the plain forms in the comments, written so that no run
# of characters is read twice: possessive where giving back can't help, and an
# address starts where its run of characters starts.
LOCAL = r"[A-Za-z0-9._%+-]"
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+){3}
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A cheap test that a text can hold a kind at all.
HINTS = {"email": r"@[A-Za-z0-9-]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){13}", "phone": r"\+[0-9]"}
# What may identify somebody: digits in three or more groups, or a word with a digit or an @ in it, each
# with or without an area code in front.  The word's first digit is looked for in its first 64 characters.
CANDIDATE = (
    r"(?<![A-Za-z0-9])(?:\([0-9]{1,5}+\)\x20?(?=[0-9]))?"
    r"(?:(?:[A-Z]{2})?[0-9]{2,5}+(?:[\x20-][0-9]{2,5}+(?![A-Za-z0-9])){2,}+"
    r"|(?=[A-Za-z._%+()-]{0,64}+[0-9@])[A-Za-z0-9]++(?:[@._%+()-]++[A-Za-z0-9]++)*+)"
)
SHORTEST = 6
GROUP = 256
SMALL_PART = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"


def _luhn(digits: Column) -> Column:
    """Does a string of digits pass the Luhn check?"""
    double = F.array(*[F.lit(d) for d in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)])
    backwards = F.split(F.reverse(digits), "")
    values = F.transform(backwards, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.get(double, d.cast("int"))))
    return F.aggregate(values, F.lit(0), lambda a, v: a + F.coalesce(v, F.lit(0))) % 10 == 0


def _passes(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(SMALL_PART)
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _runs(text: Column, pattern: str) -> Column:
    r"""All matches, left to right, as ``array<struct<gap, match>>``.

    ``\G`` ties each search to the end of the last match, so a text is read once.
    """
    whole = F.lit(rf"(?s)\G(.*?)({pattern})")
    gaps, matches = F.regexp_extract_all(text, whole, F.lit(1)), F.regexp_extract_all(text, whole, F.lit(2))
    return F.arrays_zip(gaps.alias("gap"), matches.alias("match"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` reads it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _folded(runs: Column, begin: Column, leap: Callable, step: Callable, state: str, item: str) -> Column:
    """Go through runs from left to right and collect what they give, as an array of type ``item``.

    ``step(state, run)`` gives the next state and an item, or null for none.
    Growing an array copies it, so runs are taken in groups, each with an array
    of its own; ``leap(state, group)`` gives the state behind a whole group.
    """
    empty = F.array().cast(f"array<{item}>")

    def cut(runs: Column) -> Column:
        firsts = F.sequence(F.lit(0), F.greatest(F.size(runs) - 1, F.lit(0)), F.lit(GROUP))
        return F.transform(firsts, lambda at: F.slice(runs, at + 1, GROUP))

    def pass_over(acc: Column, group: Column) -> Column:
        return F.struct(leap(acc["state"], group).alias("state"), F.array_append(acc["met"], acc["state"]).alias("met"))

    def add(acc: Column, run: Column) -> Column:
        after, one = step(acc["state"], run)
        return F.struct(after.alias("state"), F.when(one.isNull(), acc["kept"]).otherwise(F.array_append(acc["kept"], one)).alias("kept"))

    def collect(groups: Column) -> Column:
        start = F.struct(begin.alias("state"), F.array().cast(f"array<{state}>").alias("met"))
        states = F.aggregate(groups, start, pass_over, lambda acc: acc["met"])
        fold = lambda group, first: F.aggregate(group, F.struct(first.alias("state"), empty.alias("kept")), add, lambda acc: acc["kept"])
        return F.flatten(F.zip_with(groups, states, fold))

    return _let(_let(runs, cut), collect)


def _placed(runs: Column, item: Callable[[Column, Column, Column], Column], kind: str) -> Column:
    """Turn runs into ``item(run, start, end)``, dropping nulls; ``kind`` is the item's type."""

    def end(at: Column, run: Column) -> Column:
        return at + F.length(run["gap"]) + F.length(run["match"])

    def step(at: Column, run: Column) -> tuple[Column, Column]:
        return end(at, run), item(run, at + F.length(run["gap"]), end(at, run))

    return _folded(runs, F.lit(0), lambda at, group: F.aggregate(group, at, end), step, "int", kind)


def pattern_spans(text: Column) -> Column:
    """Spans that the fixed patterns find, by start and then kind; an empty array for a null or empty text."""
    found = []
    for kind in KINDS:

        def span(run: Column, start: Column, end: Column, kind: str = kind) -> Column:
            value = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"))
            return F.when(_passes(kind, run["match"]), value)

        spans = _placed(_runs(text, PATTERNS[kind]), span, RANKED)
        found.append(F.when(text.rlike(HINTS[kind]), spans).otherwise(F.array().cast(f"array<{RANKED}>")))
    return F.array_sort(F.concat(*found))


def _candidates(text: Column) -> Column:
    """Number-like words of ``SHORTEST`` characters or more, with the two words before them.

    Words are runs of letters in lower case.  Numbers and punctuation between
    them are passed over, so all numbers of a list stand behind the words that
    introduce it.  ``^`` stands for the start of the text.
    """
    runs = F.transform(
        _runs(text, CANDIDATE),
        lambda run: F.struct(
            F.length(run["gap"]).alias("gap"),
            F.length(run["match"]).alias("size"),
            F.trim(F.regexp_replace(F.lower(run["gap"]), r"[^\p{L}\p{M}]+", " ")).alias("words"),
            F.xxhash64(F.regexp_replace(F.lower(run["match"]), "[^0-9a-z]", "")).alias("instance"),
        ),
    )

    def state(acc: Column, size: Column, words: Column) -> Column:
        last_two = F.substring_index(F.trim(F.concat_ws(" ", acc["words"], words)), " ", -2)
        return F.struct((acc["at"] + size).alias("at"), last_two.alias("words"))

    def leap(acc: Column, group: Column) -> Column:
        size = F.aggregate(group, F.lit(0), lambda total, run: total + run["gap"] + run["size"])
        words = F.filter(F.transform(group, lambda run: run["words"]), lambda words: words != "")
        return state(acc, size, F.array_join(words, " "))

    def step(acc: Column, run: Column) -> tuple[Column, Column]:
        after, start = state(acc, run["gap"] + run["size"], run["words"]), acc["at"] + run["gap"]
        one = F.struct(start.alias("start"), after["at"].alias("end"), after["words"].alias("pattern"), run["instance"].alias("instance"))
        return after, F.when(run["size"] >= SHORTEST, one)

    begin = F.struct(F.lit(0).alias("at"), F.lit("^").alias("words"))
    found = _folded(runs, begin, leap, step, "struct<at: int, words: string>", PLACED)
    return F.when(text.rlike(CANDIDATE), found).otherwise(F.array().cast(f"array<{PLACED}>"))


def trusted_patterns(edges: DataFrame, min_score: float, min_seeds: int, rounds: int = 3) -> DataFrame:
    """The trusted ``pattern`` values among rows of ``pattern, instance, seed``, one for each pair.

    A seed instance is certain.  Another is as likely as its best pattern.  A
    pattern scores the mean of its instances, smoothed towards 0, so it needs
    several to score high.  It is trusted from ``min_score`` on if at least
    ``min_seeds`` of its instances are confirmed: seeds, or found behind another
    trusted pattern too.
    """
    spark, path = edges.sparkSession, new_work_path(edges.sparkSession, "patterns")
    scored = edges.select("pattern", F.col("seed").cast("double").alias("belief"), F.col("seed").alias("confirmed"))
    for step in range(rounds + 1):
        score, confirmed = F.sum("belief") / (F.count("*") + 1), F.sum(F.col("confirmed").cast("long"))
        trusted = ((score >= min_score) & (confirmed >= min_seeds)).cast("long")
        scored.groupBy("pattern").agg(score.alias("score"), trusted.alias("trusted")).write.parquet(f"{path}/{step}")
        patterns = spark.read.parquet(f"{path}/{step}")
        known = edges.join(patterns, "pattern")
        beliefs = known.groupBy("instance").agg(F.max("score").alias("best"), F.sum("trusted").alias("vouching"))
        scored = known.join(beliefs, "instance").select(
            "pattern",
            F.when(F.col("seed"), 1.0).otherwise(F.col("best")).alias("belief"),
            (F.col("seed") | (F.col("vouching") > F.col("trusted"))).alias("confirmed"),
        )
    return patterns.where("trusted = 1").select("pattern")


def personal_data(docs: DataFrame, min_score: float = 0.8, min_seeds: int = 5, rounds: int = 3) -> DataFrame:
    """``doc_id, spans`` for each row of ``docs``: pattern matches and what their contexts reveal.

    ``spans`` is ordered by start and then kind.  Offsets count code points;
    the end is exclusive.  Kind ``context`` marks an identifier found only by
    the words before it.  A null or empty text has no spans.
    """
    spark, path = docs.sparkSession, new_work_path(docs.sparkSession, "personal-data")
    docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        pattern_spans(F.coalesce("text", F.lit(""))).alias("found"),
        _candidates(F.coalesce("text", F.lit(""))).alias("candidates"),
    ).write.mode("overwrite").parquet(f"{path}/found")
    found = spark.read.parquet(f"{path}/found")

    overlap = F.exists("found", lambda s: (s["start"] < F.col("c.end")) & (s["end"] > F.col("c.start")))
    seen = found.select("row", "found", F.explode("candidates").alias("c")).select("row", "c.*", overlap.alias("seed"))
    edges = seen.groupBy("pattern", "instance").agg(F.max("seed").alias("seed"))
    edges.write.mode("overwrite").parquet(f"{path}/edges")
    trusted = trusted_patterns(spark.read.parquet(f"{path}/edges"), min_score, min_seeds, rounds)
    revealed = (
        seen.where(~F.col("seed"))
        .join(trusted, "pattern")
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", F.lit(len(KINDS)).alias("rank"), "end")).alias("revealed"))
    )
    spans = F.array_sort(F.concat("found", F.coalesce("revealed", F.array().cast(f"array<{RANKED}>"))))
    names = F.array(*map(F.lit, [*KINDS, FOUND_KIND]))
    named = F.transform(spans, lambda s: F.struct(F.get(names, s["rank"]).alias("kind"), s["start"], s["end"]))
    return found.join(revealed, "row", "left").select("doc_id", named.alias("spans"))
