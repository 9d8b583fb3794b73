"""Client master loads: bulk-load typed client records into a key-value table.

Each delivery is a folder of tab-separated files whose lines are
``client_id, residence, operation_code`` under a ``CodigoCliente...`` header.
``load_client_cells`` applies one delivery to the table: the delivery's
latest record per client replaces the stored one unless that came from a later
delivery, and clients it does not mention keep theirs.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import parsing
from tessera.operators.keyvalue import KeyValueTable, placed_cells
from tessera.operators.partitions import replace_partition
from tessera.sources.lines import read_lines


@dataclass(frozen=True)
class LoadResult:
    """The number of a load and of the cells it holds."""

    load_no: int
    cells: int


def delivery_number(path: str) -> int:
    """The number in the folder's own name: ``load007`` is 7. Names with none or several need an explicit number."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    numbers = re.findall("[0-9]+", name)
    if len(numbers) != 1:
        raise ValueError(f"can't tell the delivery's place in order from {name!r}; give its load_no")
    return int(numbers[0])


def delivery_cells(lines: DataFrame, load_no: int, on_malformed: str = "fail") -> DataFrame:
    """Stored cells of one delivery's lines: one cell per client, the latest line winning.

    Strict by default: a malformed line raises ``MalformedInputError`` before
    anything is written.
    """
    parsing.check_mode(on_malformed)
    if on_malformed == "fail":
        parsing.require_none(parsing.malformed_client_lines(lines), "client lines")
    records = parsing.parse_client_records(lines, on_malformed="drop")
    return placed_cells(records, load_no)


def load_client_cells(
    spark: SparkSession,
    input_path: str,
    table: str,
    *,
    load_no: int | None = None,
    on_malformed: str = "fail",
    rejected_path: str | None = None,
) -> LoadResult:
    """Upsert one client delivery folder into the key-value table at ``table``.

    The first load creates the table. ``load_no`` orders the deliveries, so that
    an old one loaded again doesn't replace newer values. By default it is the
    number in the folder's name.
    In drop mode malformed lines are skipped and, when ``rejected_path`` is
    given, written there for repair as Parquet rows (``source_file, line_no,
    value, load_no``).
    Running the same load again, also after a stop, leaves the same table; a
    repaired delivery replaces what it loaded before.
    """
    if load_no is None:
        load_no = delivery_number(input_path)
    lines = read_lines(spark, input_path)
    cells = delivery_cells(lines, load_no, on_malformed).persist()
    try:
        if on_malformed == "drop" and rejected_path:
            replace_partition(parsing.malformed_client_lines(lines), rejected_path, "load_no", load_no)
        KeyValueTable(spark, table).put(cells, load_no)
        return LoadResult(load_no, cells.count())
    finally:
        cells.unpersist()


def withdraw_client_load(spark: SparkSession, table: str, load_no: int) -> None:
    """Take a faulty delivery back out of the table: every client gets back what it had without it.

    Withdrawing a load twice, or one that the table doesn't hold, changes nothing.
    """
    KeyValueTable(spark, table).withdraw(load_no)
