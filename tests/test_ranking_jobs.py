"""Ranking jobs end to end: text and table inputs, strict mode, preview and report files."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators.parsing import MalformedInputError
from tessera.operators.ranking import occupation_counts, rank_order, with_position
from tessera.plans.ranking import rank_federated, rank_from_files, rank_from_tables

from helpers import read_part_lines, write_files

# Made-up ratings and users: a repeated rating, an empty rating, a user listed
# twice, an unknown user, the key 01, an empty occupation and a blank line.
RATINGS = ["1\t10\t5\t100", "1\t10\t5\t100", "1\t11\t3\t101", "2\t10\t4\t102", "3\t12\t\t103",
           "5\t13\t2\t104", "6\t13\t1\t105", "01\t10\t5\t106", "99\t10\t5\t107", ""]
USERS = ["1|24|M|engineer|11111", "2|53|F|writer|22222", "3|23|M|engineer|33333",
         "4|30|F|artist|44444", "5|41|M|doctor|55555", "5|41|M|writer|55555", "6|19|F||66666"]
FILES_EXPECTED = ["(engineer,4)", "(writer,2)", "(,1)", "(doctor,1)"]


def stage(scratch, users=USERS):
    ratings = write_files(os.path.join(scratch, "ratings"), {"r/f0.tsv": RATINGS})
    users_path = write_files(os.path.join(scratch, "users"), {"u.txt": users})
    return ratings, users_path


def test_rank_from_files_writes_one_ordered_file(spark, scratch):
    ratings, users = stage(scratch)
    shown = []
    report = rank_from_files(spark, users, ratings, os.path.join(scratch, "out"), clock=lambda: 1234, show=shown.append)
    assert report.path == os.path.join(scratch, "out", "1234_JoinAndOrder")
    assert read_part_lines(report.path) == [FILES_EXPECTED]
    assert shown == FILES_EXPECTED
    assert report.top == [("engineer", 4), ("writer", 2), ("", 1), ("doctor", 1)]


def test_existing_report_folder_is_an_error(spark, scratch):
    ratings, users = stage(scratch)
    out = os.path.join(scratch, "out")
    rank_from_files(spark, users, ratings, out, clock=lambda: 1, show=None)
    with pytest.raises(Exception, match="already exists"):
        rank_from_files(spark, users, ratings, out, clock=lambda: 1, show=None)


def test_strict_mode_fails_before_any_output(spark, scratch):
    # Made-up malformed users line.
    ratings, users = stage(scratch, USERS + ["7|20|M||"])
    out = os.path.join(scratch, "out")
    shown = []
    with pytest.raises(MalformedInputError):
        rank_from_files(spark, users, ratings, out, clock=lambda: 1, show=shown.append)
    assert not os.path.exists(out) and shown == []
    report = rank_from_files(spark, users, ratings, out, on_malformed="drop", clock=lambda: 1, show=None)
    assert read_part_lines(report.path) == [FILES_EXPECTED]


def _tables(spark):
    data = spark.createDataFrame(
        [("1", 5), ("1", None), ("2", 4), ("7", 3), (None, 2), ("99", 1)], "user_id STRING, rating INT")
    userinfo = spark.createDataFrame(
        [("1", "engineer"), ("2", "writer"), ("7", None), (None, "ghost"), ("4", "artist")],
        "user_id STRING, occupation STRING")
    return data, userinfo


def test_rank_from_tables_single_and_partitioned(spark, scratch):
    data, userinfo = _tables(spark)
    one = rank_from_tables(spark, data, userinfo, os.path.join(scratch, "a"), clock=lambda: 5)
    assert one.path.endswith("/5_DataFrames")
    assert read_part_lines(one.path) == [["[engineer,2]", "[writer,1]", "[null,1]"]]
    many = rank_from_tables(spark, data, userinfo, os.path.join(scratch, "b"), partitioned=True, clock=lambda: 5)
    assert [line for part in read_part_lines(many.path) for line in part] == ["[engineer,2]", "[writer,1]", "[null,1]"]


def test_rank_federated_with_text_users(spark, scratch):
    data, _ = _tables(spark)
    _, users = stage(scratch)
    report = rank_federated(spark, data, users, os.path.join(scratch, "out"), clock=lambda: 9, show=None)
    assert report.path.endswith("/9_DataFrames2")
    assert read_part_lines(report.path) == [["(engineer,2)", "(writer,1)"]]


def test_partitioned_report_keeps_order_across_many_parts(spark, scratch):
    rnd = random.Random(7)
    rows = [(str(rnd.randrange(400)), rnd.randrange(1, 5)) for _ in range(3000)]
    data = spark.createDataFrame([(u, r) for u, r in rows], "user_id STRING, rating INT").repartition(7)
    users = spark.createDataFrame([(str(i), f"occ{i % 97:03d}") for i in range(400)], "user_id STRING, occupation STRING")
    report = rank_from_tables(spark, data, users, os.path.join(scratch, "out"), partitioned=True, clock=lambda: 1)
    lines = [line for part in read_part_lines(report.path) for line in part]
    counts: dict[str, int] = {}
    for u, _ in rows:
        occ = f"occ{int(u) % 97:03d}"
        counts[occ] = counts.get(occ, 0) + 1
    want = [f"[{k},{n}]" for k, n in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))]
    assert lines == want


def test_pre_aggregated_count_equals_pairwise_join(spark):
    rnd = random.Random(3)
    # One hot key holding a third of the ratings, users listed several times.
    keys = [("1" if rnd.random() < 0.33 else str(rnd.randrange(60)),) for _ in range(4000)] + [(None,)] * 5
    users = [(str(rnd.randrange(70)), rnd.choice(["a", "b", "c", None])) for _ in range(150)]
    kdf = spark.createDataFrame(keys, "user_id STRING")
    udf = spark.createDataFrame(users, "user_id STRING, occupation STRING")
    got = {r.occupation: r.n_ratings for r in occupation_counts(kdf, udf).collect()}
    want = {r.occupation: r.n for r in kdf.join(udf, "user_id").groupBy("occupation").agg(F.count("*").alias("n")).collect()}
    assert got == want


def test_with_position_numbers_rows_in_order(spark):
    rnd = random.Random(11)
    rows = [(f"k{rnd.randrange(10_000):05d}", rnd.randrange(50)) for _ in range(5000)]
    df = spark.createDataFrame(rows, "occupation STRING, n_ratings BIGINT").distinct().repartition(9)
    got = [(r.position, r.occupation, r.n_ratings) for r in with_position(df, rank_order()).collect()]
    want_rows = sorted(set(rows), key=lambda t: (-t[1], t[0]))
    assert sorted(got) == [(i + 1, k, n) for i, (k, n) in enumerate(want_rows)]


@pytest.mark.parametrize("partitions", ["1", "3", "16"])
def test_all_forms_agree_at_any_partition_count(spark, scratch, partitions):
    """The same ratings and users as text and as tables give the same ranking lines."""
    rnd = random.Random(int(partitions))
    # Made-up keys, with a hot user and occupations that differ only in case or spacing.
    occupations = ["engineer", "Engineer", "engineer ", "writer", "ação", "acao", ""]
    users = [(str(u), rnd.choice(occupations)) for u in range(1, 80)] + [("5", "doctor"), ("5", "doctor")]
    ratings = ["1" if rnd.random() < 0.3 else str(rnd.randrange(0, 100)) for _ in range(2500)] + ["01", "01"]
    ratings_dir = write_files(os.path.join(scratch, "ratings"), {
        "a/f0.tsv": [f"{u}\t{i}\t3\t100" for i, u in enumerate(ratings[:1200])],
        "a/f1.tsv": [f"{u}\t{i}\t4" for i, u in enumerate(ratings[1200:])],
    })
    users_dir = write_files(os.path.join(scratch, "users"), {"u.txt": [f"{u}|30|F|{o}|z" for u, o in users]})
    data = spark.createDataFrame([(u, 3) for u in ratings], "user_id STRING, rating INT")
    userinfo = spark.createDataFrame(users, "user_id STRING, occupation STRING")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        files = rank_from_files(spark, users_dir, ratings_dir, os.path.join(scratch, "o1"), clock=lambda: 1, show=None)
        tables = rank_from_tables(spark, data, userinfo, os.path.join(scratch, "o2"), clock=lambda: 1)
        parts = rank_from_tables(spark, data, userinfo, os.path.join(scratch, "o3"), partitioned=True, clock=lambda: 1)
        fed = rank_federated(spark, data, users_dir, os.path.join(scratch, "o4"), clock=lambda: 1, show=None)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    as_rows = [line.replace("(", "[", 1)[:-1] + "]" for line in read_part_lines(files.path)[0]]
    assert read_part_lines(tables.path)[0] == as_rows
    assert [line for p in read_part_lines(parts.path) for line in p] == as_rows
    assert read_part_lines(fed.path) == read_part_lines(files.path)


def test_empty_ratings_give_one_empty_report_file(spark, scratch):
    ratings = write_files(os.path.join(scratch, "ratings"), {"r/f0.tsv": []})
    users = write_files(os.path.join(scratch, "users"), {"u.txt": USERS})
    report = rank_from_files(spark, users, ratings, os.path.join(scratch, "out"), clock=lambda: 1, show=None)
    assert read_part_lines(report.path) == [[]]
    assert report.top == []
    empty = spark.createDataFrame([], "occupation STRING, n_ratings BIGINT")
    assert with_position(empty, rank_order()).collect() == []


def test_database_jobs_read_the_named_tables(spark, scratch, monkeypatch):
    """The database entry points read the ratings and users tables they are given, then rank."""
    from tessera.plans import ranking as ranking_plans
    from tessera.sources.jdbc import JdbcConnection

    data, userinfo = _tables(spark)
    calls = []

    def fake_read(spark_, conn, table, **kw):
        calls.append((table, kw.get("partition_column"), kw.get("num_partitions")))
        return {"data": data, "userinfo": userinfo}[table]

    monkeypatch.setattr(ranking_plans, "read_jdbc_table", fake_read)
    # A made-up connection; the read is replaced, so nothing connects.
    conn = JdbcConnection("jdbc:postgresql://db.example/ratings")
    report = ranking_plans.rank_from_database(spark, conn, os.path.join(scratch, "a"), partition_column="loaded_at",
                                              num_partitions=4, clock=lambda: 3)
    assert read_part_lines(report.path) == [["[engineer,2]", "[writer,1]", "[null,1]"]]
    _, users = stage(scratch)
    fed = ranking_plans.rank_federated_from_database(spark, conn, users, os.path.join(scratch, "b"),
                                                     clock=lambda: 3, show=None)
    assert read_part_lines(fed.path) == [["(engineer,2)", "(writer,1)"]]
    assert calls == [("data", "loaded_at", 4), ("userinfo", None, None), ("data", None, None)]


def test_text_ranking_as_ordered_parts(spark, scratch):
    ratings, users = stage(scratch)
    report = rank_from_files(spark, users, ratings, os.path.join(scratch, "out"), partitioned=True,
                             clock=lambda: 7, show=None)
    assert [line for part in read_part_lines(report.path) for line in part] == FILES_EXPECTED


def test_top_ten_cut_through_ties_is_decided_by_name(spark):
    from tessera.operators.ranking import top_k

    # Eight groups tied at 5 across the cut, plus NULL and empty names.
    rows = [("a", 9), ("b", 7)] + [(f"t{i}", 5) for i in (7, 3, 5, 1, 0, 6, 2, 4)] + [(None, 5), ("", 5), ("z", 1)]
    df = spark.createDataFrame(rows, "occupation STRING, n_ratings BIGINT").repartition(5)
    got = [tuple(r) for r in top_k(df, 10).collect()]
    assert got == [(1, "a", 9), (2, "b", 7), (3, "", 5)] + [(4 + i, f"t{i}", 5) for i in range(7)]


def test_file_and_table_rankings_side_by_side(spark, scratch):
    from tessera.plans.catalog import compare_file_and_table_rankings

    folder = os.path.join(scratch, "tables")
    lines = "source_file STRING, line_no BIGINT, value STRING"
    # Made-up inputs: 'eng' agrees, 'art' differs, 'doc' only in text, NULL and 'cook' only in tables.
    spark.createDataFrame([("r", 1, "1\tx"), ("r", 2, "2\tx"), ("r", 3, "3\tx")], lines).write.parquet(
        os.path.join(folder, "rating_lines.parquet"))
    spark.createDataFrame([("u", 1, "1|1|M|eng|z"), ("u", 2, "2|1|F|art|z"), ("u", 3, "3|1|F|doc|z")], lines).write.parquet(
        os.path.join(folder, "user_lines.parquet"))
    spark.createDataFrame([("1",), ("2",), ("2",), ("4",), ("5",)], "user_id STRING").write.parquet(
        os.path.join(folder, "rating_rows.parquet"))
    spark.createDataFrame([("1", "eng"), ("2", "art"), ("4", None), ("5", "cook")], "user_id STRING, occupation STRING").write.parquet(
        os.path.join(folder, "user_rows.parquet"))
    got = sorted((tuple(r) for r in compare_file_and_table_rankings(spark, folder).collect()), key=str)
    assert got == sorted([("eng", 1, 1, True), ("art", 1, 2, False), ("doc", 1, None, False),
                          (None, None, 1, False), ("cook", None, 1, False)], key=str)
