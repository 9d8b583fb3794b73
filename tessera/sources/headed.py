"""Headed delimited folders: one header line names the columns of every file.

The header is the first line of the first file in path order. Only that one
line is removed; a later copy of it, and the first lines of other files, are
data. The header is found with one parallel aggregate (the least
``(source_file, line_no)``), so only that line reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import split_all, strip_cr
from tessera.sources.lines import relative_path


class EmptyInputError(ValueError):
    """Raised when a headed input has no line at all, so it has no header."""


@dataclass(frozen=True)
class Header:
    """The header line, where it was found, and the column names it gives."""

    source_file: str
    line_no: int
    names: tuple[str, ...]


def find_header(lines: DataFrame, delimiter: str = "\t") -> Header:
    """The first line of the first file of ``lines`` (``source_file, line_no, value``).

    Only first lines are compared (a filter on ``line_no`` that a Parquet scan
    can answer from row-group statistics), then the least path wins.
    """
    firsts = lines.where(F.col("line_no") == 1)
    first = firsts.agg(F.min(F.struct("source_file", "line_no", strip_cr("value").alias("value"))).alias("h")).first()
    h = first["h"] if first else None
    if h is None:
        raise EmptyInputError("the input has no lines, so it has no header")
    return Header(h["source_file"], h["line_no"], tuple(h["value"].split(delimiter)))


def find_header_in_folder(spark: SparkSession, path: str, delimiter: str = "\t") -> Header:
    """The header of a text folder: the first line of its first file by path.

    Only the file listing (which Spark makes anyway to plan a read) and the
    range at the start of the first non-empty file are read, whatever the
    size of the folder or of its files.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    jvm = spark.sparkContext._jvm
    # Listed files are URIs; Spark reports file paths as plain paths.
    names = sorted(jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f)).toString() for f in listing.inputFiles())
    root = path.rstrip("/")
    for name in names:
        first = (
            spark.read.option("lineSep", "\n")
            .text(name)
            .where(F.col("_metadata.file_block_start") == 0)
            .select(strip_cr("value").alias("value"))
            .first()
        )
        if first is not None:
            source = relative_path(spark, root, name)
            return Header(source, 1, tuple(first["value"].split(delimiter)))
    raise EmptyInputError("the input has no lines, so it has no header")


def without_header(lines: DataFrame, header: Header) -> DataFrame:
    """``lines`` without the header line itself."""
    is_header = (F.col("source_file") == F.lit(header.source_file)) & (F.col("line_no") == F.lit(header.line_no))
    return lines.where(~is_header)


def headed_records(lines: DataFrame, header: Header, delimiter: str = "\t") -> DataFrame:
    """One row per data line: ``source_file, line_no`` and one STRING column per header name.

    The header line and blank lines give no row. Fields are split on every
    delimiter with no trimming; a missing field is NULL and extra fields are
    ignored. Header names must be distinct and not ``source_file`` or ``line_no``.
    """
    names = header.names
    clashes = sorted({n for n in names if names.count(n) > 1} | ({"source_file", "line_no"} & set(names)))
    if clashes:
        raise ValueError(f"header names {clashes} repeat or collide with source_file/line_no")
    data = without_header(lines, header).withColumn("value", strip_cr("value")).where(F.col("value") != "")
    fields = split_all("value", delimiter)
    return data.select(
        "source_file",
        "line_no",
        *[F.get(fields, i).alias(name) for i, name in enumerate(header.names)],
    )
