"""Client deliveries upserted into the key-value table as their files arrive.

Deliveries are named so that their paths sort in delivery order. Each
micro-batch keeps the latest line per client (by path, then line number), and
stores those cells as the load named by the batch id; a replayed batch replaces
its load with the same cells. The table shows the cell of the latest path and
line, so files may arrive in any order, and a file delivered again changes nothing.
Malformed lines are set aside in ``rejected_path``, not fatal.

Every micro-batch adds a partition that later reads open, so choose a trigger that
gathers enough files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import parsing
from tessera.operators.keyvalue import KeyValueTable, decode_client_cells, placed_cells
from tessera.operators.partitions import replace_partition
from tessera.sources.lines import number_lines, read_lines_stream
from tessera.streaming.batches import start_batches


def start_client_cells_stream(
    spark: SparkSession,
    deliveries_path: str,
    table_path: str,
    checkpoint_location: str,
    *,
    rejected_path: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start upserting client delivery files under ``deliveries_path`` into ``table_path``.

    The stream owns the table: its loads are numbered by batch id.
    """
    table = KeyValueTable(spark, table_path)

    def batch(df: DataFrame, batch_id: int) -> None:
        lines = number_lines(df, deliveries_path)
        if rejected_path:
            replace_partition(parsing.malformed_client_lines(lines), rejected_path, "load_no", batch_id)
        table.put(placed_cells(parsing.parse_client_records(lines, on_malformed="drop"), delivery=0), batch_id)

    lines = read_lines_stream(spark, deliveries_path, max_files_per_trigger)
    return start_batches(lines, batch, checkpoint_location, trigger)


def read_client_cells(spark: SparkSession, table_path: str) -> DataFrame:
    """The visible cells decoded: ``row_key_hex, family, qualifier, client_id, residence, operation_code``."""
    return decode_client_cells(KeyValueTable(spark, table_path).read())
