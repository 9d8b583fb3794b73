"""Key-value cells for client records, and a keyed table that loads upsert into.

A client record becomes one cell: a 4-byte big-endian row key made from the
client id, family ``data``, qualifier ``cliente``, and the whole record as the
value (UTF-8 JSON bytes). When several lines carry the same key, the latest
line wins: higher delivery number, then later file path, then higher line
number. Every reduction below is a ``max_by`` over that order, which Spark
aggregates partially in each task before the shuffle, so a client present in
every file costs one row per task, not one row per line.

``KeyValueTable`` keeps the table as Parquet with one partition per load. A load
writes only its own cells, each with the place it came from, and readers take
the value of the highest place per key. So a small load costs what it holds,
loads may run in any order, and a load run again replaces its own partition.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.encoding import (
    CELL_FAMILY,
    CELL_QUALIFIER,
    int32_key_bytes,
    int32_key_hex,
    record_bytes,
    record_json,
)
from tessera.operators.partitions import read_partitions, replace_partition

RECORD_COLUMNS = ("client_id", "residence", "operation_code")
CELL_KEY = ("row_key", "family", "qualifier")
CELL_SCHEMA = "row_key BINARY, family STRING, qualifier STRING, value BINARY"
#: Where a cell came from; the cell of the highest place is the visible one, ties going to the higher load.
PLACE = ("delivery", "source_file", "line_no")
STORED_SCHEMA = CELL_SCHEMA + ", delivery BIGINT, source_file STRING, line_no BIGINT, load_no BIGINT"
RECORD_SCHEMA = "client_id INT, residence STRING, operation_code STRING"


def _order_struct(order: tuple[str, ...]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def _record_struct() -> Column:
    return F.struct(*[F.col(c) for c in RECORD_COLUMNS])


def encode_client_cells(records: DataFrame) -> DataFrame:
    """One cell per client record: the record's columns plus ``row_key_hex, family,
    qualifier, value_json``."""
    return records.select(
        "*",
        int32_key_hex("client_id").alias("row_key_hex"),
        F.lit(CELL_FAMILY).alias("family"),
        F.lit(CELL_QUALIFIER).alias("qualifier"),
        record_json(*RECORD_COLUMNS).alias("value_json"),
    )


def latest_records(records: DataFrame, order: tuple[str, ...] = ("load_no", "source_file", "line_no")) -> DataFrame:
    """One row per client key with the record of the latest line in ``order``:
    ``row_key_hex, family, qualifier, client_id, residence, operation_code``."""
    latest = records.groupBy(int32_key_hex("client_id").alias("row_key_hex")).agg(
        F.max_by(_record_struct(), _order_struct(order)).alias("_rec")
    )
    return latest.select(
        "row_key_hex",
        F.lit(CELL_FAMILY).alias("family"),
        F.lit(CELL_QUALIFIER).alias("qualifier"),
        *[F.col(f"_rec.{c}").alias(c) for c in RECORD_COLUMNS],
    )


def changes_by_load(records: DataFrame) -> DataFrame:
    """For each delivery, the keys whose visible record it inserted or changed.

    ``load_no, row_key_hex, client_id, residence, operation_code, is_new``.
    Each delivery is first reduced to its latest record per key; a window per
    key then compares it with the key's record after the deliveries before.
    A window holds one row per delivery of one key, so its size is bounded by
    the number of deliveries, however large each delivery is.
    """
    per_load = records.groupBy("load_no", int32_key_hex("client_id").alias("row_key_hex")).agg(
        F.max_by(_record_struct(), _order_struct(("source_file", "line_no"))).alias("_rec")
    )
    before = F.lag("_rec").over(Window.partitionBy("row_key_hex").orderBy("load_no"))
    compared = per_load.select("load_no", "row_key_hex", "_rec", before.alias("_prev"))
    changed = compared.where(F.col("_prev").isNull() | ~F.col("_rec").eqNullSafe(F.col("_prev")))
    return changed.select(
        "load_no",
        "row_key_hex",
        *[F.col(f"_rec.{c}").alias(c) for c in RECORD_COLUMNS],
        F.col("_prev").isNull().alias("is_new"),
    )


def changes_by_withdrawal(records: DataFrame, load_no: int) -> DataFrame:
    """What taking delivery ``load_no`` back out of the table changes: ``row_key_hex, client_id, is_removed, residence, operation_code``.

    One row per client whose latest record came from that delivery, unless the one
    before it is the same: the record that then shows again, or nulls if there is none.
    """
    order = _order_struct(("load_no", "source_file", "line_no"))
    others = F.col("load_no") != F.lit(load_no)
    both = records.groupBy("client_id").agg(
        F.max_by(_record_struct(), order).alias("_now"), F.max_by(F.when(others, _record_struct()), F.when(others, order)).alias("_then"))
    return both.where(~F.col("_now").eqNullSafe(F.col("_then"))).select(
        int32_key_hex("client_id").alias("row_key_hex"), "client_id", F.col("_then").isNull().alias("is_removed"),
        "_then.residence", "_then.operation_code")


def to_cells(latest: DataFrame) -> DataFrame:
    """Stored cells ``row_key, family, qualifier, value`` from one-row-per-key records."""
    return latest.select(
        int32_key_bytes("client_id").alias("row_key"),
        "family",
        "qualifier",
        record_bytes(*RECORD_COLUMNS).alias("value"),
    )


def placed_cells(records: DataFrame, delivery: int) -> DataFrame:
    """Stored cells of one load, one per client: those of ``to_cells`` with ``delivery, source_file, line_no``.

    The record of the last line wins, by file path and then line number.
    """
    last = F.max(F.struct("source_file", "line_no", "residence", "operation_code")).alias("last")
    latest = records.groupBy("client_id").agg(last).select(
        "client_id", "last.*", F.lit(CELL_FAMILY).alias("family"), F.lit(CELL_QUALIFIER).alias("qualifier"))
    return latest.select(
        int32_key_bytes("client_id").alias("row_key"), "family", "qualifier",
        record_bytes(*RECORD_COLUMNS).alias("value"),
        F.lit(delivery).cast("long").alias("delivery"), "source_file", F.col("line_no").cast("long").alias("line_no"))


def decode_client_cells(cells: DataFrame) -> DataFrame:
    """Stored cells back to ``row_key_hex, family, qualifier, client_id, residence, operation_code``.

    Columns beyond the four cell columns (such as ``is_new``) are kept at the end.
    """
    rec = F.from_json(F.decode("value", "UTF-8"), RECORD_SCHEMA)
    extra = [c for c in cells.columns if c not in (*CELL_KEY, "value")]
    return cells.select(
        F.hex("row_key").alias("row_key_hex"),
        "family",
        "qualifier",
        *[rec[c].alias(c) for c in RECORD_COLUMNS],
        *extra,
    )


# --- the keyed table ---------------------------------------------------------


@dataclass(frozen=True)
class KeyValueTable:
    """A table of cells keyed by ``(row_key, family, qualifier)``, with one partition of cells per load.

    The visible value of a key is that of the highest place, whatever order the
    loads ran in.
    """

    spark: SparkSession
    path: str

    def stored(self) -> DataFrame:
        """Every load's cells, with their places and ``load_no``."""
        return read_partitions(self.spark, self.path, STORED_SCHEMA)

    def read(self, upto: int | None = None) -> DataFrame:
        """The visible cells: of all loads, or of those numbered ``upto`` or less."""
        stored = self.stored() if upto is None else self.stored().where(F.col("load_no") <= upto)
        return stored.groupBy(*CELL_KEY).agg(F.max_by("value", _order_struct((*PLACE, "load_no"))).alias("value"))

    def changes(self, load_no: int) -> DataFrame:
        """Cells that a load inserted or changed, next to the loads with lower numbers.

        ``row_key, family, qualifier, value, is_new``: every key of that load
        whose visible value differs byte for byte from the one before it, or
        that had none.
        """
        stored, order, own = self.stored().where(F.col("load_no") <= load_no), _order_struct((*PLACE, "load_no")), F.col("load_no") == load_no
        both = stored.join(stored.where(own).select(*CELL_KEY), list(CELL_KEY), "left_semi")
        compared = both.groupBy(*CELL_KEY).agg(
            F.max_by("value", order).alias("value"), F.max_by(F.when(~own, F.col("value")), F.when(~own, order)).alias("_before"))
        return compared.where(~F.col("value").eqNullSafe(F.col("_before"))).select(
            *CELL_KEY, "value", F.col("_before").isNull().alias("is_new"))

    def put(self, cells: DataFrame, load_no: int) -> None:
        """Store ``placed_cells`` as load ``load_no``, in place of what that load held."""
        replace_partition(cells.select(*CELL_KEY, "value", *PLACE), self.path, "load_no", load_no)

    def withdraw(self, load_no: int) -> None:
        """Take a load's cells back out, so that each key shows what it had without them."""
        if not self.stored().where(F.col("load_no") == load_no).isEmpty():
            self.put(self.stored().where("false"), load_no)


# --- external stores ---------------------------------------------------------


class CellWriter(Protocol):
    """A client of an external key-value store, opened once per task."""

    def put(self, cells: list[tuple[bytes, str, str, bytes]]) -> None: ...

    def close(self) -> None: ...


def bulk_put(cells: DataFrame, open_writer: Callable[[], CellWriter], batch_size: int = 1000) -> None:
    """Send every cell to an external store in batches of ``batch_size`` puts.

    ``cells`` must already hold one row per cell key (``to_cells`` of
    ``latest_records`` gives that), so a retried task puts the same values
    again and the store ends the same. ``open_writer`` runs inside each task
    and must be picklable.
    """

    def send(rows) -> None:
        writer = open_writer()
        try:
            batch: list[tuple[bytes, str, str, bytes]] = []
            for r in rows:
                batch.append((bytes(r.row_key), r.family, r.qualifier, bytes(r.value)))
                if len(batch) >= batch_size:
                    writer.put(batch)
                    batch = []
            if batch:
                writer.put(batch)
        finally:
            writer.close()

    cells.select(*CELL_KEY, "value").foreachPartition(send)
