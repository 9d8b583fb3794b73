"""Text sinks: order, file count and folder naming."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators.sinks import report_dir, write_lines, write_ordered_parts, write_single_file

from helpers import read_part_lines


def ranking(spark, n=6000, partitions=11):
    rnd = random.Random(2)
    rows = [(f"k{i:05d}", rnd.randrange(300)) for i in range(n)]
    df = spark.createDataFrame(rows, "k STRING, n BIGINT").repartition(partitions)
    want = [f"{k}:{c}" for k, c in sorted(rows, key=lambda t: (-t[1], t[0]))]
    return df.withColumn("value", F.concat_ws(":", "k", F.col("n").cast("string"))), want


def test_single_file_keeps_global_order(spark, scratch):
    df, want = ranking(spark)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        path = write_single_file(df, [F.col("n").desc(), F.col("k").asc()], os.path.join(scratch, "one"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert read_part_lines(path) == [want]


def test_ordered_parts_read_in_name_order(spark, scratch):
    df, want = ranking(spark)
    # Small data would be coalesced into one part; keep the range partitions apart here.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        path = write_ordered_parts(df, [F.col("n").desc(), F.col("k").asc()], os.path.join(scratch, "many"))
    finally:
        spark.conf.set(key, before)
    parts = read_part_lines(path)
    assert len(parts) > 1
    assert [line for p in parts for line in p] == want


def test_plain_lines_and_existing_folders(spark, scratch):
    df, want = ranking(spark, n=50, partitions=3)
    path = write_lines(df, os.path.join(scratch, "plain"))
    assert sorted(line for p in read_part_lines(path) for line in p) == sorted(want)
    with pytest.raises(Exception, match="already exists"):
        write_lines(df, path)
    assert report_dir("/out/", "JoinAndOrder", clock=lambda: 42) == "/out/42_JoinAndOrder"
