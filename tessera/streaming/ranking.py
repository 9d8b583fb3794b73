"""The occupation ranking kept current while ratings keep arriving.

Each micro-batch counts its own ratings per occupation with the batch plan of
``tessera.operators.ranking.occupation_counts`` (ratings counted per user
before the join to the fixed users table), and writes those counts as the
partition of its batch id. The ranking is the sum over all partitions. A replayed
batch replaces its own counts, so a restart neither loses nor double-counts a file.
Every rating counts in full whatever its timestamp: there is no time window
and no watermark.

Why not a state-store aggregation: a streaming join of rating rows to the
users table runs without adaptive execution and joins every rating row, so a
user holding a third of the ratings would skew it whenever the users side is
too large to broadcast. Inside ``foreachBatch`` each micro-batch is an
ordinary batch plan: ratings are counted per user before the join, and
adaptive execution sizes the join. What is kept of a batch is one row per
occupation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import parsing
from tessera.operators.partitions import read_partitions, replace_partition
from tessera.operators.ranking import counts_by_group, ranked, top_k, user_groups
from tessera.sources.lines import read_line_values, read_line_values_stream
from tessera.streaming.batches import start_batches

COUNTS_SCHEMA = "occupation STRING, n_ratings BIGINT, batch_id BIGINT"


def start_ranking_stream(
    rating_keys: DataFrame,
    users: DataFrame,
    table_path: str,
    checkpoint_location: str,
    *,
    trigger: dict | None = None,
    name: str | None = None,
    on_top: Callable[[int, list[tuple[int, str | None, int]]], None] | None = None,
    top: int = 10,
) -> StreamingQuery:
    """Keep the ranking at ``table_path`` current from a stream of rating keys.

    ``rating_keys`` is a streaming DataFrame with a text ``user_id`` column;
    ``users`` is a fixed DataFrame of ``user_id, occupation``. ``trigger`` is
    passed to ``DataStreamWriter.trigger`` (for example
    ``{"availableNow": True}``). ``on_top``, when given, is called after each
    batch with the batch id and the ``top`` best ``(rank, occupation,
    n_ratings)`` rows of the new ranking: a continuously refreshed top list.
    """
    spark = rating_keys.sparkSession
    # The fixed users side is reduced and kept once for the life of the stream.
    groups = user_groups(users.select("user_id", "occupation")).persist()

    def batch(df: DataFrame, batch_id: int) -> None:
        replace_partition(counts_by_group(df, groups), table_path, "batch_id", batch_id)
        if on_top is not None:
            on_top(batch_id, [(r["rank"], r["occupation"], r["n_ratings"]) for r in read_top(spark, table_path, top).collect()])

    return start_batches(rating_keys, batch, checkpoint_location, trigger, name)


def rank_files_stream(
    spark: SparkSession,
    ratings_path: str,
    users_path: str,
    table_path: str,
    checkpoint_location: str,
    *,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    on_top: Callable[[int, list[tuple[int, str | None, int]]], None] | None = None,
) -> StreamingQuery:
    """Ranking from ratings text files arriving under ``ratings_path`` and a fixed users text folder.

    Malformed users lines are ignored (drop mode). ``on_top`` is as in
    ``start_ranking_stream``.
    """
    users = parsing.user_keys(read_line_values(spark, users_path))
    keys = read_line_values_stream(spark, ratings_path, max_files_per_trigger).select(
        parsing.rating_key("value").alias("user_id")
    )
    return start_ranking_stream(keys, users, table_path, checkpoint_location, trigger=trigger, on_top=on_top)


def rank_table_stream(
    ratings: DataFrame,
    users: DataFrame,
    table_path: str,
    checkpoint_location: str,
    *,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Ranking from a stream of rating rows joined to a fixed users table, keys as text."""
    keys = ratings.select(F.col("user_id").cast("string").alias("user_id"))
    users = users.select(F.col("user_id").cast("string").alias("user_id"), "occupation")
    return start_ranking_stream(keys, users, table_path, checkpoint_location, trigger=trigger)


def _current(spark: SparkSession, table_path: str) -> DataFrame:
    return read_partitions(spark, table_path, COUNTS_SCHEMA).groupBy("occupation").agg(F.sum("n_ratings").alias("n_ratings"))


def read_ranking(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest complete ranking, in ranking order."""
    return ranked(_current(spark, table_path))


def read_top(spark: SparkSession, table_path: str, k: int = 10) -> DataFrame:
    """``rank, occupation, n_ratings`` of the ``k`` best groups of the newest ranking."""
    return top_k(_current(spark, table_path), k)
