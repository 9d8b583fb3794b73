"""Occupation ranking jobs: count ratings per user occupation, rank, print and save.

Four forms share one plan and differ only in where the inputs come from and
how the report is written:

==========================  ===========================  ====================
job                         inputs                       report
==========================  ===========================  ====================
``rank_from_files``         ratings and users text       one file ``(k,n)``
``rank_from_tables``        ratings and users tables     one file ``[k,n]``
``rank_from_tables`` with   same                         ordered part files
``partitioned=True``
``rank_federated``          ratings table, users text    one file ``(k,n)``
==========================  ===========================  ====================

The ``*_ranking`` functions build the ranking DataFrame from already loaded
inputs; the jobs add reading, the strict users check, the top-10 preview and
the report.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.encoding import row_line, tuple_line
from tessera.operators import parsing
from tessera.operators.ranking import occupation_counts, rank_order, top_k, with_position
from tessera.operators.sinks import epoch_millis, report_dir, write_ordered_parts, write_single_file
from tessera.sources.jdbc import JdbcConnection, read_jdbc_table
from tessera.sources.lines import read_line_values

# Report folder suffixes, one per job form: text files, database tables, and
# a database table joined to a text file.
FILES_JOB = "JoinAndOrder"
TABLES_JOB = "DataFrames"
FEDERATED_JOB = "DataFrames2"

# The table form states the ranking in SQL over the ratings table ``data`` and
# the users table ``userinfo``. Ratings are counted per user before the join
# (see tessera.operators.ranking); the comma join is planned as an equi-join.
RANKING_FROM_VIEWS_SQL = """
SELECT u.occupation, CAST(sum(d.n * u.m) AS BIGINT) AS n_ratings
FROM (SELECT user_id, occupation, count(*) AS m
      FROM {userinfo} WHERE user_id IS NOT NULL GROUP BY user_id, occupation) u,
     (SELECT user_id, count(*) AS n
      FROM {data} WHERE user_id IS NOT NULL GROUP BY user_id) d
WHERE u.user_id = d.user_id
GROUP BY u.occupation
"""


@dataclass(frozen=True)
class RankingReport:
    """What a ranking job did: the report folder and the previewed top rows."""

    path: str
    top: list[tuple[str | None, int]]


# --- rankings from loaded inputs -----------------------------------------------


def ranking_from_lines(rating_lines: DataFrame, user_lines: DataFrame) -> DataFrame:
    """``occupation, n_ratings`` from ratings and users lines (malformed users lines ignored)."""
    keys = rating_lines.select(parsing.rating_key("value").alias("user_id"))
    return occupation_counts(keys, parsing.user_keys(user_lines))


def ranking_from_tables(spark: SparkSession, ratings: DataFrame, users: DataFrame) -> DataFrame:
    """``occupation, n_ratings`` from the ratings and users tables, in SQL.

    Keys are compared as text, so a numeric key column is cast to STRING first
    rather than left to implicit coercion. The tables are bound to the query as
    DataFrame arguments, so no session-wide view is replaced.
    """
    data = ratings.select(F.col("user_id").cast("string").alias("user_id"))
    userinfo = users.select(F.col("user_id").cast("string").alias("user_id"), "occupation")
    return spark.sql(RANKING_FROM_VIEWS_SQL, data=data, userinfo=userinfo)


def ranking_by_gender(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """``gender, rank, occupation, n_ratings``: the table ranking within each gender, null being one of its own.

    Ratings are counted per user before the join, so a user with very many costs one row per task.
    """
    keys = ratings.select(F.col("user_id").cast("string").alias("user_id")).where("user_id is not null")
    counts = keys.groupBy("user_id").agg(F.count("*").alias("ratings"))
    groups = users.select(F.col("user_id").cast("string").alias("user_id"), "gender", "occupation").groupBy(
        "user_id", "gender", "occupation").agg(F.count("*").alias("listed"))
    ranking = counts.join(groups, "user_id").groupBy("gender", "occupation").agg(
        F.sum(F.col("ratings") * F.col("listed")).alias("n_ratings"))
    order = Window.partitionBy("gender").orderBy(*rank_order())
    return ranking.select("gender", F.row_number().over(order).alias("rank"), "occupation", "n_ratings")


def ranking_federated(ratings: DataFrame, user_lines: DataFrame) -> DataFrame:
    """``occupation, n_ratings`` joining a ratings table to users text lines on the text key."""
    keys = ratings.select(F.col("user_id").cast("string").alias("user_id"))
    return occupation_counts(keys, parsing.user_keys(user_lines))


def tuple_report_lines(ranking: DataFrame) -> DataFrame:
    """``position, value``: the report lines ``(occupation,n)`` in ranking order."""
    lines = ranking.withColumn("value", tuple_line("occupation", "n_ratings"))
    return with_position(lines, rank_order()).select("position", "value")


def row_report_lines(ranking: DataFrame) -> DataFrame:
    """``position, value``: the report lines ``[occupation,n]`` in ranking order."""
    lines = ranking.withColumn("value", row_line("occupation", "n_ratings"))
    return with_position(lines, rank_order()).select("position", "value")


# --- jobs ------------------------------------------------------------------


def _preview(ranking: DataFrame, show: Callable[[str], None] | None) -> list[tuple[str | None, int]]:
    top = [(r["occupation"], r["n_ratings"]) for r in top_k(ranking, 10).collect()]
    if show is not None:
        for occupation, n in top:
            show(f"({occupation},{n})")
    return top


def _write_report(lines: DataFrame, path: str, partitioned: bool) -> None:
    """One ordered file (one writing task), or ordered part files for large rankings."""
    if partitioned:
        write_ordered_parts(lines, rank_order(), path)
    else:
        write_single_file(lines, rank_order(), path)


def _checked_users(user_lines: DataFrame, on_malformed: str) -> DataFrame:
    parsing.check_mode(on_malformed)
    if on_malformed == "fail":
        parsing.require_none(parsing.malformed_user_lines(user_lines), "users lines")
    return user_lines


def rank_from_files(
    spark: SparkSession,
    users_path: str,
    ratings_path: str,
    out: str,
    *,
    on_malformed: str = "fail",
    partitioned: bool = False,
    clock: Callable[[], int] = epoch_millis,
    show: Callable[[str], None] | None = print,
) -> RankingReport:
    """Rank occupations from a ratings text folder and a users text folder.

    Strict by default: a malformed users line fails the job before anything is
    printed or written. Prints the top 10, then writes the whole ranking as
    ``(occupation,n)`` lines into one file under ``<out>/<epoch millis>_JoinAndOrder``
    (or, with ``partitioned=True``, into ordered part files).
    """
    users = _checked_users(read_line_values(spark, users_path), on_malformed)
    ranking = ranking_from_lines(read_line_values(spark, ratings_path), users).persist()
    try:
        top = _preview(ranking, show)
        path = report_dir(out, FILES_JOB, clock)
        _write_report(ranking.withColumn("value", tuple_line("occupation", "n_ratings")), path, partitioned)
    finally:
        ranking.unpersist()
    return RankingReport(path, top)


def rank_from_tables(
    spark: SparkSession,
    ratings: DataFrame,
    users: DataFrame,
    out: str,
    *,
    partitioned: bool = False,
    clock: Callable[[], int] = epoch_millis,
) -> RankingReport:
    """Rank occupations from the ratings and users tables with SQL and save the report.

    ``ratings`` and ``users`` are tables as the database gives them, for
    example from ``tessera.sources.jdbc.read_jdbc_table``. Writes
    ``[occupation,n]`` lines, NULL as ``null``, under
    ``<out>/<epoch millis>_DataFrames``: one file, or with ``partitioned=True``
    many part files whose name order is the ranking order.
    """
    ranking = ranking_from_tables(spark, ratings, users)
    lines = ranking.withColumn("value", row_line("occupation", "n_ratings"))
    path = report_dir(out, TABLES_JOB, clock)
    _write_report(lines, path, partitioned)
    return RankingReport(path, [])


def rank_federated(
    spark: SparkSession,
    ratings: DataFrame,
    users_path: str,
    out: str,
    *,
    on_malformed: str = "fail",
    partitioned: bool = False,
    clock: Callable[[], int] = epoch_millis,
    show: Callable[[str], None] | None = print,
) -> RankingReport:
    """Rank occupations joining a ratings table to a users text folder.

    Strict by default on users lines; prints the top 10 and writes
    ``(occupation,n)`` lines into one file under ``<out>/<epoch millis>_DataFrames2``
    (or, with ``partitioned=True``, into ordered part files).
    """
    users = _checked_users(read_line_values(spark, users_path), on_malformed)
    ranking = ranking_federated(ratings, users).persist()
    try:
        top = _preview(ranking, show)
        path = report_dir(out, FEDERATED_JOB, clock)
        _write_report(ranking.withColumn("value", tuple_line("occupation", "n_ratings")), path, partitioned)
    finally:
        ranking.unpersist()
    return RankingReport(path, top)


def rank_by_gender(ratings: DataFrame, users: DataFrame, out: str) -> str:
    """Write the ranking within each gender as lines of ``gender, rank, occupation, n_ratings``, tab-separated and in order.

    ``out`` must not exist yet. Nulls are written as ``null``.
    """
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in ("gender", "rank", "occupation", "n_ratings")]
    lines = ranking_by_gender(ratings, users).withColumn("value", F.concat_ws("\t", *fields))
    return write_ordered_parts(lines, [F.col("gender").asc_nulls_last(), F.col("rank").asc()], out)


# --- jobs reading the database -------------------------------------------------


def rank_from_database(
    spark: SparkSession,
    conn: JdbcConnection,
    out: str,
    *,
    ratings_table: str = "data",
    users_table: str = "userinfo",
    partition_column: str | None = None,
    num_partitions: int | None = None,
    users_partition_column: str | None = None,
    users_num_partitions: int | None = None,
    partitioned: bool = False,
    clock: Callable[[], int] = epoch_millis,
) -> RankingReport:
    """``rank_from_tables`` over the ratings and users tables of a database.

    The ratings table is read in ``num_partitions`` parallel ranges of
    ``partition_column`` when both are given, and the users table likewise.
    """
    ratings = read_jdbc_table(
        spark, conn, ratings_table, partition_column=partition_column, num_partitions=num_partitions
    )
    users = read_jdbc_table(
        spark, conn, users_table, partition_column=users_partition_column, num_partitions=users_num_partitions
    )
    return rank_from_tables(spark, ratings, users, out, partitioned=partitioned, clock=clock)


def rank_federated_from_database(
    spark: SparkSession,
    conn: JdbcConnection,
    users_path: str,
    out: str,
    *,
    ratings_table: str = "data",
    partition_column: str | None = None,
    num_partitions: int | None = None,
    partitioned: bool = False,
    on_malformed: str = "fail",
    clock: Callable[[], int] = epoch_millis,
    show: Callable[[str], None] | None = print,
) -> RankingReport:
    """``rank_federated`` with the ratings table read from a database."""
    ratings = read_jdbc_table(
        spark, conn, ratings_table, partition_column=partition_column, num_partitions=num_partitions
    )
    return rank_federated(spark, ratings, users_path, out, partitioned=partitioned, on_malformed=on_malformed, clock=clock, show=show)


def rank_by_gender_from_database(
    spark: SparkSession,
    conn: JdbcConnection,
    out: str,
    *,
    ratings_table: str = "data",
    users_table: str = "userinfo",
    partition_column: str | None = None,
    num_partitions: int | None = None,
) -> str:
    """``rank_by_gender`` over the ratings and users tables of a database."""
    ratings = read_jdbc_table(spark, conn, ratings_table, partition_column=partition_column, num_partitions=num_partitions)
    return rank_by_gender(ratings, read_jdbc_table(spark, conn, users_table), out)
