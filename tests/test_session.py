"""Where lineage is cut: the checkpoint folder a session uses."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from tessera.session import CLEANUP_KEY, checkpoint, checkpoint_dir, choose_checkpoint_dir


def test_an_existing_folder_is_kept():
    assert choose_checkpoint_dir("hdfs://nn/ckpt/abc", "hdfs://nn/other", "yarn") is None


def test_the_named_folder_is_used():
    assert choose_checkpoint_dir(None, "s3a://bucket/ckpt", "k8s://api") == "s3a://bucket/ckpt"


def test_a_cluster_without_a_folder_is_an_error():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        choose_checkpoint_dir(None, None, "spark://master:7077")


def test_local_mode_gets_a_fresh_folder():
    path = choose_checkpoint_dir(None, None, "local[4]")
    assert path and os.path.isdir(path)


def test_checkpoint_cuts_lineage(spark):
    assert checkpoint_dir(spark)
    df = checkpoint(spark.range(10).selectExpr("id * 2 AS x"))
    assert "LogicalRDD" in df._jdf.queryExecution().logical().toString()
    assert sorted(r.x for r in df.collect()) == list(range(0, 20, 2))


def test_checkpoint_leaves_no_shuffle_files(spark):
    def shuffle_files() -> set[str]:
        found = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().iterator()
        names = set()
        while found.hasNext():
            names.add(found.next().getName())
        return {name for name in names if name.startswith("shuffle_")}

    setting, before = spark.conf.get(CLEANUP_KEY, None), shuffle_files()
    counts = checkpoint(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    waited = time.monotonic()
    while not shuffle_files() <= before:  # Spark removes them in the background
        assert time.monotonic() - waited < 10
        time.sleep(0.05)
    assert spark.conf.get(CLEANUP_KEY, None) == setting
    assert counts.count() == 7
