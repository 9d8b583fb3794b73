"""Similar items and rankings without one user, on small made-up ratings."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.operators.ranking import ranks_without_one_user
from tessera.operators.similar import _by_blocks, similar_items


def by_comparing_all_pairs(rated: set[tuple[str, int]], k: int) -> set[tuple]:
    raters = defaultdict(set)
    for user, item in rated:
        raters[item].add(user)
    rows = set()
    for a in raters:
        common = {b: len(raters[a] & raters[b]) for b in raters if b != a}
        scored = sorted((-n / (len(raters[a] | raters[b]) + 10), b, n) for b, n in common.items() if n > 1)
        rows |= {(a, i, b, n, -s) for i, (s, b, n) in enumerate(scored[:k], 1)}
    return rows


@pytest.mark.parametrize("busiest", [0, 3, 8])
def test_similar_items_equal_a_comparison_of_all_pairs(spark, busiest):
    rnd = random.Random(7)
    # Five users rated most of the items and forty a few, so many pairs share busy users only.
    rated = {(f"busy{u}", i) for u in range(5) for i in range(120) if rnd.random() < 0.7}
    rated |= {(f"u{u}", rnd.randrange(150)) for u in range(40) for _ in range(5)}
    table = spark.createDataFrame(sorted(rated), "user_id string, item_id long")
    got = similar_items(table, k=3, busiest=busiest).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == by_comparing_all_pairs(rated, 3)


def test_only_the_most_similar_items_of_each_block_are_passed_on(spark):
    rated = spark.range(4).crossJoin(spark.range(60).withColumnRenamed("id", "item_id")).selectExpr("cast(id as string) user_id", "item_id")
    items = rated.groupBy("item_id").agg(F.count("*").alias("n"), F.lit(0).alias("bits"))
    got = _by_blocks(rated, items, k=2, damping=10, blocks=3).collect()  # of 60 * 59 pairs
    assert len(got) == 60 * 3 * 2 and {(r.n_both, r.n_common) for r in got} == {(8, 4)}


def test_similar_items_leave_out_a_null_item_and_shuffle_the_ratings_once(spark, scratch):
    rated = {(f"u{u}", i) for u in range(30) for i in range(25) if u * i % 7 < 3}
    path = os.path.join(scratch, "rated")
    spark.createDataFrame([*sorted(rated), *((f"u{u}", None) for u in range(30))], "user_id string, item_id long").write.parquet(path)
    found = similar_items(spark.read.parquet(path).distinct(), k=3, busiest=2)
    assert {tuple(r) for r in found.collect()} == by_comparing_all_pairs(rated, 3)
    final = found._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    assert final.count("FileScan") == 1


def test_no_ratings_have_no_similar_items(spark):
    assert similar_items(spark.createDataFrame([], "user_id string, item_id long")).count() == 0


def test_ranks_when_one_user_is_left_out(spark):
    ratings = spark.createDataFrame([(u,) for u in ["a"] * 5 + ["b"] * 4 + ["c"] * 3 + ["d", None, "unknown"]], "user_id string")
    # "b" is listed with two occupations and "c" twice with one.
    users = spark.createDataFrame([("a", "x"), ("b", "y"), ("b", None), ("c", "z"), ("c", "z"), ("d", "y"), (None, "w")], "user_id string, occupation string")
    got = {tuple(r) for r in ranks_without_one_user(ratings, users).collect()}
    # All: z 6, x 5, y 5, null 4. Without a: z, y, null, x. Without b: z, x, y, null. Without c: x, y, null, z. Without d: z, x, y, null.
    assert got == {("z", 6, 1, 1, 4), ("x", 5, 2, 1, 4), ("y", 5, 3, 2, 3), (None, 4, 4, 3, 4)}
    assert ranks_without_one_user(ratings.where("false"), users).count() == 0
