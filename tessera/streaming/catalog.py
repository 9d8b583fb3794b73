"""The streams run over a folder of input tables stored as Parquet, from their first file to their last.

Each run writes the table's rows with Spark to a fresh folder under the session's
checkpoint folder, as files that arrive in two deliveries: the rows of the first
source file (or load, or loading day), then all others. The library's stream runs until it
has taken the first delivery, stops, and goes on from its checkpoint with the
second. Rows are dealt to files in their order, so paths sort in delivery order,
and Spark sizes the files by the data.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.session import checkpoint_dir
from tessera.streaming.clients import read_client_cells, start_client_cells_stream
from tessera.streaming.ranking import rank_files_stream, rank_table_stream, read_ranking, read_top
from tessera.streaming.requests import read_request_results, start_request_stream

AVAILABLE_NOW = {"availableNow": True}


def _run_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark)}/stream-{name}-{uuid.uuid4().hex}"


def _deliver(rows: DataFrame, delivery: Column, write: Callable[[DataFrame, str], None], folder: str,
             start: Callable[[], StreamingQuery]) -> None:
    """Write the rows of the smallest ``delivery``, run the stream, then do so with all other rows."""
    first = rows.agg(F.min(delivery)).first()[0]
    in_first = delivery.eqNullSafe(F.lit(first))
    for i, part in enumerate((rows.where(in_first), rows.where(~in_first)), 1):
        write(part, f"{folder}/{i}")
        start().awaitTermination()


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a line table's values as text files whose paths sort in the order of loads, source files and lines."""
    order = [c for c in ("load_no", "source_file", "line_no") if c in lines.columns]
    lines.repartitionByRange(*order).sortWithinPartitions(*order).select("value").write.text(path)


def _deliver_lines(spark: SparkSession, tables: str, table: str, folder: str, start: Callable[[], StreamingQuery],
                   delivery: str = "source_file") -> None:
    _deliver(spark.read.parquet(f"{tables}/{table}.parquet"), F.col(delivery), write_lines, folder, start)


def _ranking_run(spark: SparkSession, tables: str) -> str:
    run = _run_folder(spark, "ranking")
    write_lines(spark.read.parquet(f"{tables}/user_lines.parquet"), f"{run}/users_in")
    _deliver_lines(spark, tables, "rating_lines", f"{run}/ratings_in", lambda: rank_files_stream(
        spark, f"{run}/ratings_in", f"{run}/users_in", f"{run}/ranking", f"{run}/ckpt", trigger=AVAILABLE_NOW))
    return f"{run}/ranking"


def rank_occupations_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The ranking after all ratings files have arrived: ``occupation, n_ratings`` in ranking order."""
    return read_ranking(spark, _ranking_run(spark, tables))


def top_occupations_stream(spark: SparkSession, tables: str) -> DataFrame:
    """``rank, occupation, n_ratings`` of the ten best groups after all ratings files have arrived."""
    return read_top(spark, _ranking_run(spark, tables), 10)


def rank_occupations_table_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The ranking after all rows have reached the ratings table."""
    run = _run_folder(spark, "table-ranking")
    rows = spark.read.parquet(f"{tables}/rating_rows.parquet")
    users = spark.read.parquet(f"{tables}/user_rows.parquet")

    def start() -> StreamingQuery:
        stream = spark.readStream.schema(rows.schema).option("recursiveFileLookup", "true").parquet(f"{run}/ratings_in")
        return rank_table_stream(stream, users, f"{run}/ranking", f"{run}/ckpt", trigger=AVAILABLE_NOW)

    _deliver(rows, F.to_date("loaded_at"), lambda part, path: part.write.parquet(path), f"{run}/ratings_in", start)
    return read_ranking(spark, f"{run}/ranking")


def load_client_cells_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The key-value table after all delivery files have arrived, one row per client key."""
    run = _run_folder(spark, "clients")
    _deliver_lines(spark, tables, "client_lines", f"{run}/clients_in", lambda: start_client_cells_stream(
        spark, f"{run}/clients_in", f"{run}/cells", f"{run}/ckpt", rejected_path=f"{run}/rejected", trigger=AVAILABLE_NOW),
        delivery="load_no")
    return read_client_cells(spark, f"{run}/cells")


def process_requests_stream(spark: SparkSession, tables: str) -> DataFrame:
    """``value``: the band line of every request record after all request files have arrived."""
    run = _run_folder(spark, "requests")
    _deliver_lines(spark, tables, "request_lines", f"{run}/requests_in", lambda: start_request_stream(
        spark, f"{run}/requests_in", f"{run}/out", f"{run}/ckpt", trigger=AVAILABLE_NOW))
    return read_request_results(spark, f"{run}/out")
