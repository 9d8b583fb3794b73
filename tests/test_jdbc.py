"""JDBC read options and range conditions. No database server runs here, so the reads themselves are not checked."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from tessera.sources.jdbc import JdbcConnection, jdbc_options, text_ranges

# A made-up connection; nothing connects to it.
CONN = JdbcConnection("jdbc:postgresql://db.example/ratings", {"user": "u", "password": "p", "driver": "org.postgresql.Driver"})


def test_one_query_without_ranges():
    o = jdbc_options(CONN, "data")
    assert o == {"url": CONN.url, "user": "u", "password": "p", "driver": "org.postgresql.Driver",
                 "dbtable": "data", "fetchsize": "10000"}


def test_ranges_of_a_timestamp_column():
    lo, hi = dt.datetime(2024, 1, 1), dt.datetime(2026, 12, 31, 23, 59)
    o = jdbc_options(CONN, "data", partition_column="loaded_at", num_partitions=64, lower_bound=lo, upper_bound=hi)
    assert (o["partitionColumn"], o["numPartitions"]) == ("loaded_at", "64")
    assert (o["lowerBound"], o["upperBound"]) == ("2024-01-01 00:00:00", "2026-12-31 23:59:00")


def test_no_ranges_for_an_empty_or_single_valued_table():
    assert "partitionColumn" not in jdbc_options(CONN, "data", partition_column="c", num_partitions=8)
    assert "partitionColumn" not in jdbc_options(
        CONN, "data", partition_column="c", num_partitions=8, lower_bound=5, upper_bound=5)
    assert "partitionColumn" not in jdbc_options(
        CONN, "data", partition_column="c", num_partitions=1, lower_bound=1, upper_bound=9)


@pytest.mark.parametrize("bounds", ["123456789", [], ["5"], ["m", "5", "5", "o'x", ""]])
def test_text_ranges_hold_exactly_once_for_every_value(spark, bounds):
    values = [None, "", " ", "0", "01", "1", "10", "9", "99", "x", "É", "o'x", "o'y", "M", "m"]
    ids = spark.createDataFrame([(v,) for v in values], "id string")
    ranges = text_ranges("id", bounds)
    found = [r.id for condition in ranges for r in ids.where(condition).collect()]
    assert sorted(found, key=str) == sorted(values, key=str)
    db = duckdb.connect()  # in this process only
    db.execute("CREATE TABLE t AS SELECT unnest($1::VARCHAR[]) AS id", [values])
    for collation in ("", " COLLATE NOCASE"):
        found = [r[0] for c in text_ranges(f"id{collation}", bounds) for r in db.execute(f"SELECT id FROM t WHERE {c}").fetchall()]
        assert sorted(found, key=str) == sorted(values, key=str)
