"""Database tables read over JDBC with the database's own schema, in parallel ranges.

Connection details always come from the caller. A table is read in
``num_partitions`` ranges of ``partition_column`` (numeric, date or timestamp);
when no bounds are given they are asked of the database with one
``MIN``/``MAX`` query, so the ranges cover the table's real span. Rows whose
partition column is NULL are read by the first range, so every row is read
exactly once whatever the number of ranges. Spark pushes column pruning and
simple filters down into the generated SQL.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcConnection:
    """Where and how to connect: a JDBC URL plus driver properties (user, password, driver...)."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        return {"url": self.url, **self.properties}


def table_bounds(spark: SparkSession, conn: JdbcConnection, table: str, column: str) -> tuple[object, object]:
    """``(min, max)`` of ``column`` in ``table``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.format("jdbc").options(**conn.options()).option("dbtable", query).load().first()
    return row["lo"], row["hi"]


def jdbc_options(
    conn: JdbcConnection,
    table: str,
    *,
    partition_column: str | None = None,
    num_partitions: int | None = None,
    lower_bound: object | None = None,
    upper_bound: object | None = None,
    fetchsize: int = 10_000,
) -> dict[str, str]:
    """The reader options for ``table``: ranges of ``partition_column`` when there is
    more than one partition and the bounds are known and differ, else one query."""
    options = {**conn.options(), "dbtable": table, "fetchsize": str(fetchsize)}
    ranged = (
        partition_column
        and num_partitions
        and num_partitions > 1
        and lower_bound is not None
        and upper_bound is not None
        and lower_bound != upper_bound
    )
    if ranged:
        options.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions),
        )
    return options


def read_jdbc_table(
    spark: SparkSession,
    conn: JdbcConnection,
    table: str,
    *,
    partition_column: str | None = None,
    num_partitions: int | None = None,
    lower_bound: object | None = None,
    upper_bound: object | None = None,
    fetchsize: int = 10_000,
) -> DataFrame:
    """The whole ``table`` with its own schema.

    With ``partition_column`` and ``num_partitions`` the read is split into
    that many parallel range queries; bounds not given are asked of the
    database. Otherwise it is one query.
    """
    if partition_column and num_partitions and num_partitions > 1 and (lower_bound is None or upper_bound is None):
        lo, hi = table_bounds(spark, conn, table, partition_column)
        lower_bound = lo if lower_bound is None else lower_bound
        upper_bound = hi if upper_bound is None else upper_bound
    options = jdbc_options(
        conn, table, partition_column=partition_column, num_partitions=num_partitions,
        lower_bound=lower_bound, upper_bound=upper_bound, fetchsize=fetchsize,
    )
    return spark.read.format("jdbc").options(**options).load()


def text_ranges(column: str, bounds: Iterable[str]) -> list[str]:
    """SQL conditions that together hold exactly once for every value of a text ``column``, null and empty ones included.

    ``bounds`` are the values at which a new range begins. The database compares by
    its own collation, so conditions never compare two bounds with each other:
    each range takes what the ranges before it left over.
    """
    starts = ["'" + b.replace("'", "''") + "'" for b in dict.fromkeys(bounds)]
    ranges = [f"{column} IS NULL"]
    for i, start in enumerate(starts):
        ranges.append(" AND ".join([f"{column} < {start}", *(f"{column} >= {earlier}" for earlier in starts[:i])]))
    ranges.append(" AND ".join([f"{column} IS NOT NULL", *(f"{column} >= {start}" for start in starts)]))
    return ranges


def read_jdbc_table_by_text(
    spark: SparkSession, conn: JdbcConnection, table: str, column: str, bounds: Iterable[str] = "123456789", fetchsize: int = 10_000
) -> DataFrame:
    """The whole ``table`` with its own schema, read by one query for each range of a text ``column``.

    The default ``bounds`` deal ids written in digits by their first digit. Every row is read exactly once.
    """
    properties = {**conn.properties, "fetchsize": str(fetchsize)}
    return spark.read.jdbc(conn.url, table, predicates=text_ranges(column, bounds), properties=properties)
