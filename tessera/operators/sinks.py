"""Text sinks: plain lines, one ordered file, and ordered part files.

Report folders are named ``<out>/<epoch millis>_<job>``; the clock is a
parameter so tests can fix it. Writing into an existing folder is an error,
as Spark's default save mode makes it.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame


def epoch_millis() -> int:
    return int(time.time() * 1000)


def report_dir(out: str, job: str, clock: Callable[[], int] = epoch_millis) -> str:
    """``<out>/<epoch millis>_<job>``."""
    return f"{out.rstrip('/')}/{clock()}_{job}"


def write_lines(lines: DataFrame, path: str, column: str = "value") -> str:
    """Write one text line per row, one file per partition, in no particular order."""
    lines.select(column).write.mode("errorifexists").text(path)
    return path


def write_single_file(lines: DataFrame, order: list[Column], path: str, column: str = "value") -> str:
    """Write the lines in ``order`` into exactly one part file.

    One task sorts and writes the lines. Use it for results that one task can
    write, such as a ranking of groups.
    """
    (
        lines.repartition(1)
        .sortWithinPartitions(*order)
        .select(column)
        .write.mode("errorifexists")
        .text(path)
    )
    return path


def write_ordered_parts(lines: DataFrame, order: list[Column], path: str, column: str = "value") -> str:
    """Write the lines in ``order`` over many part files.

    Each task writes one range of the sort, so reading the part files in name
    order, line by line, gives the whole order.
    """
    lines.orderBy(*order).select(column).write.mode("errorifexists").text(path)
    return path
