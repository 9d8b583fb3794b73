"""Comparing two tables as bags of records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import field, split_strict
from tessera.operators.parsing import USER_MIN_FIELDS, USERS_DELIMITER, clean_line

USER_COLUMNS = ("user_id", "age", "gender", "occupation", "zip_code")


def differing_counts(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """The distinct rows that both tables hold a different number of times, with ``left_name`` and ``right_name``, those numbers.

    Both need the same columns. Values compare exactly and null equals null. All
    rows are counted in one aggregation, so neither repeats nor nulls need a join.
    """
    both = left.withColumn("_side", F.lit(0)).unionByName(right.withColumn("_side", F.lit(1)))
    counts = [F.count_if(F.col("_side") == side).alias(name) for side, name in enumerate((left_name, right_name))]
    return both.groupBy(*left.columns).agg(*counts).where(F.col(left_name) != F.col(right_name))


def user_records_of_lines(lines: DataFrame) -> DataFrame:
    """The five user columns as text of every well-formed users line; missing and empty fields are null."""
    fields = lines.select(split_strict(clean_line("value"), USERS_DELIMITER).alias("f")).where(F.size("f") >= USER_MIN_FIELDS)
    return fields.select(*(F.nullif(field(F.col("f"), i), F.lit("")).alias(c) for i, c in enumerate(USER_COLUMNS)))


def users_that_differ(lines: DataFrame, rows: DataFrame) -> DataFrame:
    """User records that the users text and the users table hold a different number of times: ``n_in_file, n_in_table``."""
    table = rows.select(*(F.nullif(F.col(c).cast("string"), F.lit("")).alias(c) for c in USER_COLUMNS))
    return differing_counts(user_records_of_lines(lines), table, "n_in_file", "n_in_table")
