"""Repairing the structure of conversations at the least cost.

A sound conversation has at most one system turn, then user and assistant turns
in strict alternation, ending with the assistant.  Turns may be kept, deleted,
given another role, or inserted, each at a price; blank and repeated turns have
to go.  The cheapest edits come from a table over suffixes: for each state of
the conversation, what the rest will cost.  Less its least entry, such a vector
takes few forms, so its change over any block of turns is looked up in a table
made once (the method of Four Russians).  A block is opened only to trace its
edits, from the known vector behind it.

Only short descriptions of the turns are sorted and gathered, one letter for
each turn in the end, so even a huge conversation is no larger in one task than
its own list of edits.  Texts are joined to the turns that stay.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.session import new_work_path

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
SPACE = " \t\n\x0b\x0c\r"
BLOCK = 4
PIECE_BITS = 13

# A turn's letter says its role (system, user, assistant, other) and whether it
# is sound, truncated, to be deleted, or one more copy of the turn before it.
LETTERS = "suaoSUAO12345678"
ROLES = str.maketrans(LETTERS, "suao" * 4)
SYMBOLS = str.maketrans(LETTERS, "0123" + "4567" + "8" * 8)
COPIES = frozenset("5678")
TO_DELETE = "8"
LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}

# States: nothing yet, after a system, user or assistant turn.  The next state by
# role, and the role of an inserted or changed turn, which the state decides.
FOLLOWS = ({"0": 1, "1": 2}, {"1": 2}, {"2": 3}, {"1": 2})
WANTED = ("1", "1", "2", "1")
# An edit's code, in small letters where it makes an assistant turn.
INSERTS, REROLES = {"1": "I", "2": "i"}, {"1": "R", "2": "r"}


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in costs:
        costs = [min(c, INSERT + costs[FOLLOWS[s][WANTED[s]]]) for s, c in enumerate(costs)]
    return tuple(costs)


FAR = 1 << 20
AT_END = _with_inserts([0, FAR, FAR, 0])


def costs_before(symbol: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """The cost of the rest from each state, before a turn, from the costs after it."""
    costs = [DELETE + c for c in after]
    if symbol != TO_DELETE:
        flaw, role = TRUNCATED * (symbol >= "4"), str(int(symbol) % 4)
        for state, follows in enumerate(FOLLOWS):
            costs[state] = min(costs[state], REROLE + flaw + after[follows[WANTED[state]]])
            if role in follows:
                costs[state] = min(costs[state], KEEP + flaw + after[follows[role]])
    return _with_inserts(costs)


@dataclass(frozen=True)
class BlockTables:
    """``to[n][vector][block]`` and ``cost[n][vector][block]`` for blocks of ``n`` turns, read as numbers to base 9."""

    vectors: list[tuple[int, ...]]
    to: list[list[list[int]]]
    cost: list[list[list[int]]]


@functools.lru_cache(maxsize=1)
def block_tables() -> BlockTables:
    vectors, number, steps = [AT_END], {AT_END: 0}, []
    for vector in vectors:
        row = []
        for symbol in "012345678":
            costs = costs_before(symbol, vector)
            least = min(costs)
            normal = tuple(c - least for c in costs)
            if normal not in number:
                number[normal] = len(vectors)
                vectors.append(normal)
            row.append((number[normal], least))
        steps.append(row)
    step_to, step_cost = np.moveaxis(np.array(steps), 2, 0)
    to, cost = [np.arange(len(vectors))[:, None]], [np.zeros((len(vectors), 1), int)]
    for _ in range(BLOCK):
        # One more turn in front of each block.
        cost.append((cost[-1][:, None, :] + step_cost[to[-1]].swapaxes(1, 2)).reshape(len(vectors), -1))
        to.append(step_to[to[-1]].swapaxes(1, 2).reshape(len(vectors), -1))
    return BlockTables(vectors, [t.tolist() for t in to], [c.tolist() for c in cost])


@functools.lru_cache(maxsize=1 << 16)
def trace(block: str, vector: int, state: int) -> tuple[tuple[str, ...], int]:
    """The edits of a block's turns and the state after them, given the number of the vector behind the block.

    Of equally cheap edits it takes the first by letter: D, I, K, R.
    """
    costs = [block_tables().vectors[vector]]
    for symbol in reversed(block):
        costs.append(costs_before(symbol, costs[-1]))
    edits = []
    for symbol in block:
        before, after, edit = costs.pop(), costs[-1], ""
        while before[state] != DELETE + after[state]:
            wanted, role, flaw = WANTED[state], str(int(symbol) % 4), TRUNCATED * (symbol >= "4")
            inserted = FOLLOWS[state][wanted]
            if before[state] == INSERT + before[inserted]:
                edit, state = edit + INSERTS[wanted], inserted
                continue
            kept = FOLLOWS[state].get(role)
            if kept is not None and before[state] == KEEP + flaw + after[kept]:
                edit, state = edit + "K", kept
            else:
                edit, state = edit + REROLES[wanted], inserted
            break
        else:
            edit += "D"
        edits.append(edit)
    return tuple(edits), state


def cheapest_edits(letters: str) -> tuple[int, list[str], str]:
    """Total cost, the edits at each turn, and those behind the last turn."""
    tables, symbols = block_tables(), letters.translate(SYMBOLS)
    cuts = [0, *range(len(symbols) % BLOCK or BLOCK, len(symbols) + 1, BLOCK)] if symbols else [0]
    blocks = [symbols[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
    cost, behind = 0, [0]
    for block in reversed(blocks):
        which = int(block, 9)
        cost += tables.cost[len(block)][behind[-1]][which]
        behind.append(tables.to[len(block)][behind[-1]][which])
    cost += tables.vectors[behind.pop()][0]
    state, edits = 0, []
    for block in blocks:
        traced, state = trace(block, behind.pop(), state)
        edits += traced
    closing = ""
    while AT_END[state]:
        closing, state = closing + INSERTS[WANTED[state]], FOLLOWS[state][WANTED[state]]
    return cost, edits, closing


def _described(conversations: DataFrame) -> DataFrame:
    """The columns that decide about a turn, with a digest for its text; null texts and roles count as one space."""
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    seen = F.rtrim(text, F.lit(SPACE))
    fault = F.when(seen == "", 2).when(F.right(seen, F.lit(1)).isin(".", "!", "?"), 0).otherwise(1)
    return conversations.select(
        "conv_id", "turn", role.alias("role"), F.left(text, F.lit(32)).alias("head"), F.md5(text).alias("digest"), fault.alias("fault"), text.alias("text")
    )


def _in_order(rows: DataFrame, keys: list[str], value: Column) -> Column:
    pairs = F.array_sort(F.collect_list(F.struct(*keys, value.alias("value"))))
    return F.transform(pairs, lambda pair: pair["value"])


REPAIR_TYPE = (
    "cost bigint, illegal bigint, audit string, closing string, pieces array<struct<at: bigint, edits: array<string>>>"
)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = {name: [] for name in ("cost", "illegal", "audit", "closing", "pieces")}
        for pieces in batch.column("pieces").to_pylist():
            letters = "".join(piece["letters"] for piece in pieces)
            cost, edits, closing = cheapest_edits(letters)
            roles, at, kept = letters.translate(ROLES), 0, []
            for piece in pieces:
                end = at + len(piece["letters"])
                turns = zip(piece["letters"], edits[at:end], strict=True)
                kept.append({"at": piece["at"], "edits": [edit for letter, edit in turns if letter not in COPIES]})
                at = end
            found["cost"].append(cost)
            found["illegal"].append(sum(pair not in LEGAL for pair in zip(roles, roles[1:], strict=False)))
            found["audit"].append(("".join(edits) + closing).upper())
            found["closing"].append(closing)
            found["pieces"].append(kept)
        columns = [pa.array(found[f], t) for f, t in zip(found, ARROW_TYPES, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], ["conv_id", *found])


ARROW_TYPES = [
    pa.int64(),
    pa.int64(),
    pa.string(),
    pa.string(),
    pa.list_(pa.struct([("at", pa.int64()), ("edits", pa.list_(pa.string()))])),
]


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(report, repaired)`` for rows of ``conv_id, turn, role, text``; other columns are not read.

    ``report`` has one row for each conversation: ``gaps`` in the numbers of its
    turns, its ``blank``, ``duplicate`` and ``truncated`` turns (the first that
    applies), ``illegal`` pairs of neighbouring roles, the ``cost`` of the repair
    and its ``audit``, the initials of the edits in order.

    ``repaired`` has one row for each turn of the sound conversations, ``conv_id,
    place, step, role, text``, in the order of ``place`` and ``step``.

    Turns are taken by number, nulls first, and of one number by role and text
    (its first 32 characters, then a digest).  Null texts and roles count as one
    space.  A conversation without a turn worth keeping has no repaired rows.
    """
    spark, path = conversations.sparkSession, new_work_path(conversations.sparkSession, "conversations")
    described = _described(conversations)
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "head", "digest"]
    turns = described.groupBy("conv_id", "turn", "role", "head", "digest", "fault").agg(F.count("*").alias("copies"))
    ordered = turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    ordered.write.mode("overwrite").parquet(f"{path}/turns")
    turns = spark.read.parquet(f"{path}/turns")

    first = turns.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    blank, repeats = F.col("fault") == 2, F.col("first").isNull()
    role = F.coalesce(F.array_position(F.array(*map(F.lit, "sua")), F.left("role", F.lit(1))), F.lit(0))
    kind = F.when(blank | repeats, 2).otherwise(F.col("fault"))
    place = (F.when(role == 0, 4).otherwise(role) + 4 * kind).cast("int")
    letter, copy = F.substr(F.lit(LETTERS), place, F.lit(1)), F.substr(F.lit(LETTERS), place + 4 * (3 - kind), F.lit(1))
    judged = turns.join(first, "at", "left").select(
        "conv_id",
        "turn",
        "at",
        F.concat(letter, F.repeat(copy, (F.col("copies") - 1).cast("int"))).alias("letters"),
        F.when(blank, F.col("copies")).otherwise(0).alias("blank"),
        F.when(blank, 0).otherwise(F.col("copies") - F.when(repeats, 0).otherwise(1)).alias("duplicate"),
        F.when(repeats, 0).otherwise((F.col("fault") == 1).cast("int")).alias("truncated"),
    )
    # Numbers of neighbouring turns are consecutive within a partition, so a piece's first number gives all.
    piece = F.shiftright("at", PIECE_BITS).alias("piece")
    pieces = judged.groupBy("conv_id", piece).agg(F.min("at").alias("at"), F.array_join(_in_order(judged, ["at"], F.col("letters")), "").alias("letters"))
    whole = pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "letters"))).alias("pieces"))
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    whole.mapInArrow(_repair, f"conv_id {id_type}, {REPAIR_TYPE}").write.mode("overwrite").parquet(f"{path}/edits")
    edits = spark.read.parquet(f"{path}/edits")

    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = judged.groupBy("conv_id").agg(
        F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"), *[F.sum(c).cast("long").alias(c) for c in ("blank", "duplicate", "truncated")]
    )
    report = counts.join(edits.select("conv_id", "illegal", "cost", "audit"), "conv_id")
    return report, _repaired(described, turns, edits)


def _repaired(described: DataFrame, turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns that stay, each with its text, and the inserted ones."""
    by_piece = edits.select(F.explode("pieces").alias("piece")).select("piece.at", F.posexplode("piece.edits").alias("i", "edit"))
    staying = by_piece.where("edit != 'D'").select((F.col("at") + F.col("i")).alias("at"), "edit")
    # A turn that stays is the first with its role and text, so these name it.
    known = staying.join(turns, "at").select("conv_id", "role", "digest", F.col("at").alias("place"), "edit")
    texts = described.where("fault != 2").groupBy("conv_id", "role", "digest").agg(F.first("text").alias("text"))
    found = known.join(texts, ["conv_id", "role", "digest"], "left").select("conv_id", "place", "edit", "role", "text")
    last = F.lit((1 << 63) - 1).alias("place")
    closing = edits.where("closing != ''").select("conv_id", last, F.col("closing").alias("edit"), F.lit("").alias("role"), F.lit("").alias("text"))
    steps = found.unionByName(closing).select("*", F.posexplode(F.split("edit", "")).alias("step", "code"))
    role = F.when(F.col("code").isin("I", "R"), "user").when(F.col("code").isin("i", "r"), "assistant").otherwise(F.col("role"))
    text = F.when(F.lower("code") == "i", "").otherwise(F.col("text"))
    return steps.where(~F.col("code").isin("D", "")).select("conv_id", "place", "step", role.alias("role"), text.alias("text"))
