"""Tables written one load at a time, each load being one partition that running it again replaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.files import path_exists


def replace_partition(rows: DataFrame, path: str, column: str, number: int, fmt: str = "parquet") -> None:
    """Write ``rows`` as the only rows of the partition ``column = number`` of the table at ``path``.

    Spark swaps the partition in when the write is done, so a stopped write
    changes nothing and a repeated one leaves the same table. Other partitions stay.
    """
    if rows.isEmpty():  # a dynamic overwrite leaves a partition alone that gets no row
        rows.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/{column}={number}")
        return
    replace_partitions(rows.withColumn(column, F.lit(number).cast("long")), path, column, fmt)


def replace_partitions(rows: DataFrame, path: str, column: str, fmt: str = "parquet") -> None:
    """Write ``rows`` in place of what the table at ``path`` has for their values of ``column``; other partitions stay."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).format(fmt).save(path)


def read_partitions(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """All partitions of the table at ``path``; ``schema`` ends with the partition column. No rows if there is no table yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("lineSep", "\n").format(fmt).load(path)
