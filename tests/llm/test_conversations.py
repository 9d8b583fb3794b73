"""Repairs and tries of conversations against plain versions of their rules; all turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from tessera.llm.repair import apply_repairs, cheapest_edits, find_repairs
from tessera.llm.rows import digests_of_sorted
from tessera.llm.trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, digest int, path int"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def by_trying_all(marks: bytes) -> tuple[int, str]:
    """Cost and letters of the best of all repairs, with up to two turns inserted at a place."""

    @cache
    def rest(i: int, last: str, inserted: int) -> tuple[float, str]:
        found = [(0, "")] if i == len(marks) and last in ("", "a") else []
        if inserted < 2:
            cost, letters = rest(i, NEXT[last], inserted + 1)
            found.append((cost + 2, "I" + letters))
        if i < len(marks):
            kind, fault = "?sua"[marks[i] // 4], marks[i] % 4
            steps = [(3, "D", last)]
            if fault < 2:
                steps.append((2 + fault, "R", NEXT[last]))
                if kind == NEXT[last] or (kind == "s" and not last):
                    steps.append((fault, "K", kind))
            for price, letter, role in steps:
                cost, letters = rest(i + 1, role, 0)
                found.append((cost + price, letter + letters))
        return min(found, default=(float("inf"), ""))

    return rest(0, "", 0)


def test_cheapest_edits_equal_trying_all():
    rnd = random.Random(1)
    for n in (*range(40), 90, 200):
        for _ in range(20):
            marks = bytes(rnd.choice((rnd.randrange(16), 8, 12)) for _ in range(n))
            assert cheapest_edits(marks) == by_trying_all(marks)


def test_repairs_of_odd_conversations(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),  # sound
        (2, None, "user", "One."), (2, 3, "user", "One."), (2, 7, "assistant", "And then"), (2, 7, "tool", " \t"),
        (3, 0, None, None), (None, 4, "assistant", "Alone."), (None, 4, "assistant", "Alone.")]
    turns = spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA)
    repairs = find_repairs(turns)
    assert {r[0]: tuple(r)[1:] for r in repairs.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 1, 1, 1, 2, 7, "KDKD"), 3: (0, 1, 0, 0, 0, 3, "D"), None: (0, 0, 1, 0, 1, 5, "IKD")}
    repaired = defaultdict(list)
    for conv_id, role, text in apply_repairs(turns, repairs).collect():
        repaired[conv_id].append((role, text))
    assert repaired[1] == [("system", "Be brief."), ("user", "Hi?"), ("assistant", "Hello.")]
    assert repaired[2] == [("user", "One."), ("assistant", "And then")] and 3 not in repaired
    assert find_repairs(turns.where("false")).count() == 0 == apply_repairs(turns.where("false"), repairs.where("false")).count()


def test_digests_join_a_keys_values(spark):
    rows = spark.createDataFrame([(1, "a"), (1, ""), (1, "b"), (None, "é")], "k long, v string").coalesce(1)
    assert {tuple(r) for r in digests_of_sorted(rows, "k", "v", "\n").collect()} == {
        (1, hashlib.sha256(b"a\n\nb").hexdigest()), (None, hashlib.sha256("é".encode()).hexdigest())}


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
            if d:
                below[tuple(turns[:d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(conv_id)
    found = set()

    def add(node: tuple) -> tuple[int, int]:
        sums = [add(n) for n in below[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        leaves, saved = sum(n for n, _ in sums) or 1, saved + sum(s for _, s in sums)
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        found.add((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(below[node]), leaves, saved, digest))
        return leaves, saved

    add(())
    return found


@pytest.mark.parametrize("partitions", [1, 30])
def test_trie_equals_building_it_turn_by_turn(spark, partitions):
    rnd = random.Random(2)
    conversations = {i: [(rnd.choice("ua"), rnd.choice(("x", "y z", ""))) for _ in range(rnd.choice((0, 1, 3, 6)))] for i in range(150)}
    conversations |= {i: [("u", "the same"), ("a", "to all")] * 3 for i in range(150, 220)} | {300: [("u", "long one")] * 400, 301: [("u", "long one")] * 250}
    rows = [(i, t, role, text, 0, 0) for i, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    turns, ids = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = [tuple(r) for r in conversation_trie(turns, ids).collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(got) == len(set(got)) and set(got) == plain_trie(conversations)


def test_trie_of_nothing_and_of_nulls(spark):
    turns = spark.createDataFrame([(5, None, None, None, 0, 0), (6, 1, "", "", 0, 0)], SCHEMA)
    assert conversation_trie(turns.where("false")).count() == 0
    assert {(r.conv_id, r.depth, r.n_convs) for r in conversation_trie(turns).collect()} == {(5, 0, 2), (5, 1, 2)}
    assert conversation_trie(turns.where("false"), turns.select("conv_id")).select(F.sum("n_convs")).first()[0] == 2
