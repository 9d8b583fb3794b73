"""Item rankings, recommendations and the users comparison on small made-up rows, and recommendations on the given tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.operators.items import items_by_rating, top_items_by_group
from tessera.operators.recommend import compare_hits, items_by_raters, most_rated, rated_items, recommend_items
from tessera.operators.reconcile import users_that_differ
from tessera.operators.visits import split_into_visits
from tessera.plans.rating_table import load_rating_table, read_rating_table, read_rejected_lines

from helpers import data_dir, write_files

RATINGS = "user_id string, item_id long, rating int, rated_at string, loaded_at string"
CUTOFF = "2026-07-01T00:00:00Z"


def ratings(spark, *rows):
    times = {c: F.col(c).cast("timestamp") for c in ("rated_at", "loaded_at")}
    return spark.createDataFrame(rows, RATINGS).withColumns(times)


def test_only_the_latest_rating_counts(spark):
    rows = ratings(
        spark, ("1", 7, 1, "2024-01-03", "2024-01-03"), ("1", 7, 5, "2024-01-02", "2024-02-01"), ("1", 7, None, "2024-01-09", "2024-01-09"),
        ("1", 7, 1, "2024-01-03", "2024-01-03"), ("2", 7, 4, "2024-01-01", "2024-01-01"), ("2", 7, 5, "2024-01-01", "2024-01-01"),
        (None, 7, 5, "2024-01-01", "2024-01-01"), ("2", 8, 3, "2024-01-01", "2024-01-01"), ("2", 9, None, "2024-01-01", "2024-01-01"))
    mean = 9 / 3
    assert [tuple(r) for r in items_by_rating(rows).collect()] == [
        (7, 2, 3.0, pytest.approx((6 + 10 * mean) / 12)), (8, 1, 3.0, pytest.approx((3 + 10 * mean) / 11))]
    assert items_by_rating(rows.where("false")).count() == 0


def test_top_items_of_null_and_tied_groups(spark):
    day = ("2024-01-01", "2024-01-01")
    rows = ratings(spark, ("1", 5, 1, *day), ("1", 5, 1, *day), ("1", 4, 1, *day), ("1", 3, None, *day), ("2", 9, 1, *day), (None, 1, 1, *day), ("3", 1, 1, *day))
    users = spark.createDataFrame([("1", "eng"), ("1", "eng"), ("2", None), (None, "x")], "user_id string, occupation string")
    got = {tuple(r) for r in top_items_by_group(rows, users, k=2).collect()}
    assert got == {("eng", 1, 5, 4), ("eng", 2, 3, 2), (None, 1, 9, 1)}


def test_records_are_compared_as_bags(spark):
    lines = spark.createDataFrame([("f", i, v) for i, v in enumerate(
        ["1|20|M|eng|z", "1|20|M|eng|z\r", "2|||art|", "2|||art", "3|1|M", "", "4|09|F|x|1|extra", "5|5||y|5"])], "source_file string, line_no long, value string")
    rows = spark.createDataFrame([("1", 20, "M", "eng", "z"), ("2", None, None, "art", None), ("2", None, "", "art", ""), ("4", 9, "F", "x", "1"), (None,) * 5],
                                 "user_id string, age int, gender string, occupation string, zip_code string")
    assert {tuple(r) for r in users_that_differ(lines, rows).collect()} == {
        ("1", "20", "M", "eng", "z", 2, 1), ("4", "09", "F", "x", "1", 1, 0), ("4", "9", "F", "x", "1", 0, 1), ("5", "5", None, "y", "5", 1, 0), (None,) * 5 + (0, 1)}


def by_looking_at_all_items(rows: set[tuple[str, int]], k: int) -> dict[str, list[int]]:
    order = [i for i, _ in sorted(Counter(i for _, i in rows).items(), key=lambda x: (-x[1], x[0]))]
    mine = defaultdict(set)
    for user, item in rows:
        mine[user].add(item)
    return {u: [i for i in order if i not in known][:k] for u, known in mine.items()}


def in_order(found) -> dict[str, list[int]]:
    users = defaultdict(dict)
    for r in found.collect():
        assert r["rank"] not in users[r.user_id]
        users[r.user_id][r["rank"]] = r.item_id
    assert all(sorted(ranks) == list(range(1, len(ranks) + 1)) for ranks in users.values())
    return {u: [item for _, item in sorted(ranks.items())] for u, ranks in users.items()}


def test_recommendations_keep_their_promises_and_find_what_users_rate_later(spark):
    table = spark.read.parquet(os.path.join(data_dir("sf0.01"), "rating_rows.parquet"))
    rated = rated_items(table, CUTOFF)
    known = {tuple(r) for r in rated.collect()}
    popular = by_looking_at_all_items(known, 10)
    assert in_order(most_rated(rated, items_by_raters(rated))) == popular
    found = in_order(recommend_items(rated))
    assert found.keys() == popular.keys()
    assert all(len(set(items)) == len(popular[u]) and not any((u, i) in known for i in items) for u, items in found.items())
    hits = compare_hits(table, CUTOFF)
    assert hits["most_rated"] >= 50 and hits["recommended"] >= hits["most_rated"] / 2


def test_groups_of_users_get_what_their_group_rates(spark):
    # Made-up tastes: even users rate even items, odd users odd ones; user 0 has rated everything but item 1.
    rows = [(str(u), i) for u in range(1, 60) for i in range(40) if i % 2 == u % 2 and (u * 7 + i) % 5] + [("0", i) for i in range(40) if i != 1]
    found = in_order(recommend_items(spark.createDataFrame(rows, "user_id string, item_id long"), k=3))
    assert found["0"] == [1]
    assert sum(i % 2 == int(u) % 2 for u, items in found.items() if u != "0" for i in items) > 0.9 * 3 * 59


def test_loading_ratings_twice_adds_nothing(spark, scratch):
    # Made-up ratings lines.
    first = ["1\t7\t5\t100", "", "01\t7\t\t100\tx\r", "1\t7\t5\t100", "1\t7\t6\t100", "\t9223372036854775808\t1\t1", "1\t7\t5"]
    folder = write_files(os.path.join(scratch, "in"), {"a b/f=0.tsv": first, "f1.tsv": ["2\t8\t1\t99999999999", "2\t8\t1\t0"]})
    table, rejected = os.path.join(scratch, "ratings"), os.path.join(scratch, "rejected")
    for _ in range(2):
        load_rating_table(spark, folder, table, rejected)
        got = [(r.source_file, r.line_no, r.user_id, r.item_id, r.rating) for r in read_rating_table(spark, table).orderBy("source_file", "line_no").collect()]
        assert got == [("a b/f=0.tsv", 1, "1", 7, 5), ("a b/f=0.tsv", 3, "01", 7, None), ("a b/f=0.tsv", 4, "1", 7, 5), ("f1.tsv", 2, "2", 8, 1)]
        assert sorted(r.line_no for r in read_rejected_lines(spark, rejected).collect()) == [1, 2, 5, 6, 7]
    load_rating_table(spark, write_files(os.path.join(scratch, "more"), {"f2.tsv": ["3\t1\t1\t1"]}), table, rejected)
    assert read_rating_table(spark, table).count() == 5


def test_visits_go_on_over_midnight_and_end_after_long_pauses(spark):
    times = ["2024-01-01 23:40:00", "2024-01-02 00:10:00", "2024-01-02 00:10:00", "2024-01-02 00:40:00.000001", "2024-01-04 00:00:00", "2024-01-03 23:59:59"]
    rows = ratings(spark, *(("1", i % 2, None, t, t) for i, t in enumerate(times)), (None, 1, 1, times[0], times[0]), ("2", 1, 1, times[0], times[0]))
    got = [(r.user_id, str(r.started_at)[8:19], str(r.ended_at)[8:19], r.n_ratings, r.n_items) for r in split_into_visits(rows).orderBy("user_id", "started_at").collect()]
    assert got == [("1", "01 23:40:00", "02 00:10:00", 3, 2), ("1", "02 00:40:00", "02 00:40:00", 1, 1), ("1", "03 23:59:59", "04 00:00:00", 2, 2),
                   ("2", "01 23:40:00", "01 23:40:00", 1, 1)]
