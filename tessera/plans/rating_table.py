"""Loading the ratings text export into a typed ratings table, for the jobs that read ratings as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import parsing
from tessera.operators.partitions import read_partitions, replace_partitions
from tessera.sources.lines import read_lines

RATINGS_SCHEMA = "line_no BIGINT, user_id STRING, item_id BIGINT, rating INT, rated_at TIMESTAMP, source_file STRING"
REJECTED_SCHEMA = "line_no BIGINT, value STRING, source_file STRING"


def load_rating_table(spark: SparkSession, input_path: str, table: str, rejected: str) -> None:
    """Add the ratings files under ``input_path`` to the Parquet table at ``table``, and their malformed lines to ``rejected``.

    Both are partitioned by ``source_file``, the path under ``input_path``. Loading a
    file again, as after a stop, replaces its rows, so none is there twice. A file
    that has no well-formed line any more keeps the rows that it had.
    """
    lines = read_lines(spark, input_path)
    replace_partitions(parsing.malformed_rating_lines(lines), rejected, "source_file")
    replace_partitions(parsing.parse_ratings(lines), table, "source_file")


def read_rating_table(spark: SparkSession, table: str) -> DataFrame:
    """``source_file, line_no, user_id, item_id, rating, rated_at`` of all files loaded so far."""
    return read_partitions(spark, table, RATINGS_SCHEMA).select("source_file", "line_no", "user_id", "item_id", "rating", "rated_at")


def read_rejected_lines(spark: SparkSession, rejected: str) -> DataFrame:
    """``source_file, line_no, value`` of the lines set aside so far."""
    return read_partitions(spark, rejected, REJECTED_SCHEMA).select("source_file", "line_no", "value")
