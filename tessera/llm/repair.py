"""Repair of a conversation's structure with the fewest, cheapest edits.

A sound conversation is empty, or has an optional system turn followed by pairs of
a user's and an assistant's turn. Turns may be kept, deleted or given another role,
and empty turns may be inserted. What the rest of a conversation costs depends only
on the role that came last, so one small vector per turn, computed from the end,
tells the best edit everywhere. Vectors are stored for one turn in about the square
root of all; the others are computed again, block by block, when the edits are
written from the start.

A conversation's edits are one string and hold one letter a turn, so one task holds
that string, but never the conversation's texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import groupby, pairwise
from math import isqrt
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.rows import batches_of, rows_of, spread_by
from tessera.session import ship_package

KEEP, INSERT, RENAME, DELETE = 0, 2, 2, 3
#: A turn's fault. A truncated turn adds 1 to the cost unless it is deleted; blank and duplicate ones must be.
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
#: The role that came last: none, system, user or assistant. The next role after each, if a turn's role may be chosen.
NONE, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Costs after the last turn by the role that came last: pairs have to be completed.
END = (0, 2 * INSERT, INSERT, 0)
WHITE = " \t\n\x0b\f\r"
#: The order of turns; a digest stands for the text.
ORDER = ("conv_id", "turn", "role", "digest")
FOUND = pa.schema([*((c, pa.int64()) for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])
REPAIRED = pa.schema([("conv_id", pa.int64()), ("role", pa.string()), ("text", pa.string())])

Costs = tuple[int, ...]


@cache
def costs_before(mark: int, after: Costs) -> Costs:
    """Least costs from before a turn to the end, by the role that came last, given those after the turn.

    ``mark`` is ``4 * kind + fault``, kind being the turn's role.
    """
    kind, fault = divmod(mark, 4)
    costs = []
    for last in range(4):
        best = DELETE + after[last]
        if fault <= TRUNCATED:
            best = min(best, RENAME + fault + after[NEXT[last]])
            if _may_follow(kind, last):
                best = min(best, KEEP + fault + after[kind])
        costs.append(best)
    for _ in range(3):
        costs = [min(costs[last], INSERT + costs[NEXT[last]]) for last in range(4)]
    return tuple(costs)


def _may_follow(kind: int, last: int) -> bool:
    return kind == NEXT[last] or (kind == SYSTEM and last == NONE)


@cache
def edits_at(mark: int, last: int, after: Costs) -> tuple[str, int]:
    """The cheapest edits up to and with a turn, the least in ASCII order among equals, and the role that then came last."""
    (kind, fault), here, letters = divmod(mark, 4), costs_before(mark, after), ""
    while True:
        if here[last] == DELETE + after[last]:
            return letters + "D", last
        if here[last] == INSERT + here[NEXT[last]]:
            letters, last = letters + "I", NEXT[last]
        elif _may_follow(kind, last) and here[last] == KEEP + fault + after[kind]:
            return letters + "K", kind
        else:
            return letters + "R", NEXT[last]


def _back(mark: int, after: Costs) -> tuple[Costs, int]:
    """Costs before a turn less the least of them, and that. Only differences matter; they take few values."""
    costs = costs_before(mark, after)
    return tuple(c - min(costs) for c in costs), min(costs)


def cheapest_edits(marks: bytes) -> tuple[int, str]:
    """Cost and letters of the best repair of a conversation, given as one mark a turn."""
    width, cost, after, stored = isqrt(len(marks)) + 1, 0, END, {}
    for i in reversed(range(len(marks))):
        if (i + 1) % width == 0 or i + 1 == len(marks):
            stored[i // width] = after
        after, least = _back(marks[i], after)
        cost += least
    cost, last, letters = cost + after[NONE], NONE, []
    for block in range(len(stored)):
        turns, vectors = marks[block * width:(block + 1) * width], [stored[block]]
        for mark in reversed(turns[1:]):
            vectors.append(_back(mark, vectors[-1])[0])
        for mark, after in zip(turns, reversed(vectors), strict=True):
            found, last = edits_at(mark, last, after)
            letters.append(found)
    return cost, "".join(letters) + "I" * (END[last] // INSERT)


def _turns(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.md5(text).alias("digest"))


def find_repairs(turns: DataFrame) -> DataFrame:
    """Each conversation's faults and its cheapest repair.

    ``turns`` has ``conv_id, turn, role, text``; other columns are left out. Turns
    are taken in order of ``turn``, nulls first, and those of equal number by role and
    a digest of the text. A null role or text counts as one space. The result has a row per
    ``conv_id`` (null being one) with ``gaps``, the numbers missing between the
    lowest and highest turn; ``blank``, ``duplicate`` (same role and text as an
    earlier turn) and ``truncated`` (not ending in ``.``, ``!`` or ``?``), each turn
    counted once, in this order; ``illegal``, neighbours whose roles may not follow
    each other; ``cost`` and ``audit``, the repair's cost and letters: K for kept, D for
    deleted (a must for blank and duplicate turns), R for another role, I for an
    inserted empty turn. Roles are told apart by their first letter.
    """
    ship_package(turns.sparkSession)
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    copy = F.row_number().over(Window.partitionBy("spread", "conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first()))
    fault = F.when(F.col("last") == "", BLANK).when(F.col("copy") > 1, DUPLICATE).when(~F.col("last").isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    kind = F.when(F.startswith("role", F.lit("s")), SYSTEM).when(F.startswith("role", F.lit("u")), USER).when(F.startswith("role", F.lit("a")), ASSISTANT).otherwise(NONE)
    marked = (_turns(turns).select("conv_id", "turn", "role", "digest", last.alias("last"), spread_by("conv_id").alias("spread")).repartition("spread").withColumn("copy", copy)
              .sortWithinPartitions(*ORDER).select("conv_id", "turn", (4 * kind + fault).alias("mark")))
    return marked.mapInArrow(_find, ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in FOUND))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return batches_of((_repair(conv_id, turns) for conv_id, turns in groupby(rows_of(batches), itemgetter(0))), FOUND)


def _repair(conv_id: int | None, turns: Iterator[tuple]) -> tuple:
    marks, lowest, highest, numbers = bytearray(), None, None, 0
    for _, turn, mark in turns:
        marks.append(mark)
        if turn is not None and turn != highest:
            lowest, highest, numbers = turn if lowest is None else lowest, turn, numbers + 1
    faults = [sum(marks.count(4 * kind + fault) for kind in range(4)) for fault in (BLANK, DUPLICATE, TRUNCATED)]
    kinds = marks.translate(bytes(i // 4 for i in range(256)))
    illegal = sum(last == NONE or kind != NEXT[last] for last, kind in pairwise(kinds))
    return (conv_id, highest - lowest + 1 - numbers if numbers else 0, *faults, illegal, *cheapest_edits(bytes(marks)))


def apply_repairs(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id, role, text`` of the repaired conversations, by the letters that ``find_repairs`` gave for the same ``turns``.

    A conversation's rows come in order and in one partition. Its texts are read as a stream.
    """
    ship_package(turns.sparkSession)
    letters = repairs.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"),
                             F.lit(None).cast("string").alias("digest"), F.col("audit").alias("text"))
    # A conversation's letters come first: only they have no role.
    rows = letters.unionByName(_turns(turns)).repartition(spread_by("conv_id")).sortWithinPartitions("conv_id", F.col("role").isNotNull(), *ORDER)
    return rows.select("conv_id", "role", "text").mapInArrow(_apply, "conv_id long, role string, text string")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    groups = groupby(rows_of(batches), itemgetter(0))
    return batches_of((row for _, rows in groups for row in _edited(rows)), REPAIRED, at_once=1000)


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    conv_id, _, letters = next(rows)
    last = NONE
    for letter in letters:
        role, text = (None, "") if letter == "I" else next(rows)[1:]
        if letter == "D":
            continue
        last = NEXT[last] if letter != "K" else "?sua".index(role[0])
        yield conv_id, role if letter == "K" else ROLES[last], text
