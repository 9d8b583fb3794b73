"""Text folders as tables of lines.

Every job in this library reads delimited text through these readers:

``read_lines``
    One row per line with its file and 1-based line number:
    ``source_file STRING, line_no BIGINT, value STRING``. Use it when line order
    matters (a header line, "the latest line wins").

``read_line_values``
    One row per line, ``value STRING`` only, through Spark's splittable line
    reader. Use it when only the lines themselves matter (counting), so that a
    single large file still spreads over many tasks.

``read_lines_stream``, ``number_lines``
    The same for files that arrive: the stream's lines carry their file and place,
    and a micro-batch's lines are numbered from those.

All read every file under ``path`` recursively, take ``\\n`` as the only line
separator and keep a trailing ``\\r`` in ``value``; parsers strip it.
``source_file`` is the path relative to ``path``, so files sort in delivery
order by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint

# Streams take files of any age: by default Spark skips those a week older than the newest. For this it
# remembers the path of every file taken, in the driver and the checkpoint; move old files to another
# folder and start a new checkpoint when they become too many.
MAX_FILE_AGE = "36500d"


def _qualified_root(spark: SparkSession, path: str) -> str:
    """The fully qualified ``path`` written as Spark reports file paths (not percent-encoded),
    with a trailing slash."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root = fs.makeQualified(hpath).toString()
    return root if root.endswith("/") else root + "/"


def _relative(spark: SparkSession, path: str, file_path_col):
    root = _qualified_root(spark, path)
    # Spark reports paths as URIs; local ones may read "file:/x" or "file:///x".
    variants = {root, root.replace("file:///", "file:/", 1), root.replace("file:/", "file:///", 1)}
    rel = file_path_col
    for v in sorted(variants, key=len, reverse=True):
        rel = F.when(rel.startswith(v), F.substring(rel, len(v) + 1, 1 << 30)).otherwise(rel)
    return rel


def relative_path(spark: SparkSession, root: str, file_path: str) -> str:
    """``file_path`` (as Spark reports it) relative to the folder ``root``."""
    qualified = _qualified_root(spark, root)
    for v in sorted({qualified, qualified.replace("file:///", "file:/", 1), qualified.replace("file:/", "file:///", 1)},
                    key=len, reverse=True):
        if file_path.startswith(v):
            return file_path[len(v):]
    return file_path


def _located(lines: DataFrame) -> DataFrame:
    return lines.select(F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_start"), "value")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path`` with its file and line number.

    Spark's line reader splits files of any size into ranges for separate tasks.
    """
    return number_lines(_located(spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)), path)


def number_lines(located: DataFrame, path: str) -> DataFrame:
    """``source_file, line_no, value`` of lines read from under ``path`` with their ranges, such as a stream's micro-batch.

    Each line is tagged once with a row id that grows within its range, and this
    copy is written to the shared checkpoint folder. A line's number is its
    position in its range plus the lines of the file's earlier ranges, all taken
    from the copy, so later reads can't split the files otherwise. Whole files must be given.
    """
    tagged = checkpoint(located.select("_path", "_start", F.monotonically_increasing_id().alias("_row"), "value"))
    ranges = tagged.groupBy("_path", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    numbered = tagged.join(ranges.select("_path", "_start", "_first", before), ["_path", "_start"])
    # The reader reports paths URL-encoded, with "+" standing for itself.
    decoded = F.url_decode(F.replace("_path", F.lit("+"), F.lit("%2B")))
    return numbered.select(
        _relative(located.sparkSession, path, decoded).alias("source_file"),
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "value",
    )


def _arriving(spark: SparkSession, path: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path)


def read_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of files as they arrive under ``path``, with their ranges; ``number_lines`` numbers those of a micro-batch."""
    return _located(_arriving(spark, path, max_files_per_trigger))


def read_line_values(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path`` as ``value``, read in splittable chunks."""
    return (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(path)
        .select("value")
    )


def read_line_values_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``read_line_values`` as a stream over files arriving under ``path``."""
    return _arriving(spark, path, max_files_per_trigger).select("value")
