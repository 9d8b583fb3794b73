"""Small files (job configurations, model files) read from any file system the cluster reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def read_small_file(spark: SparkSession, path: str, encoding: str = "UTF-8") -> str:
    """The whole text of ``path``, read on the driver through Hadoop's file system API.

    No Spark job runs, so this can be used before any job starts. Only for
    small files, since the text is held by the driver.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, encoding)
    finally:
        stream.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
