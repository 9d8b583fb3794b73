"""Rows in and out of Arrow batches, and digests of sorted values, for jobs that read sorted rows as a stream."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread_by(column: str) -> Column:
    """What to repartition by so that each value's rows meet.

    Spark leaves out a repartition by the column itself after a union of tables that are
    partitioned by it, although adaptive execution may have changed their partitions.
    """
    return F.xxhash64(column)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The batches' rows, one after another."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def batches_of(rows: Iterable[tuple], schema: pa.Schema, at_once: int = 5000) -> Iterator[pa.RecordBatch]:
    """Arrow batches of ``at_once`` rows."""
    for some in batched(rows, at_once):
        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*some, strict=True), schema, strict=True)], schema=schema)


def digests_of_sorted(rows: DataFrame, key: str, value: str, separator: str) -> DataFrame:
    """``key, sha256``: the SHA-256 of each key's values in a row, with ``separator`` between them.

    A key's rows must lie in one partition, next to each other and in order. They
    are read as a stream, so a key may have any number of them.
    """
    schema = pa.schema([("key", pa.int64()), ("sha256", pa.string())])
    between = separator.encode()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of(map(digest, groupby(rows_of(batches), itemgetter(0))), schema)

    def digest(group: tuple[int, Iterator[tuple]]) -> tuple[int, str]:
        found = hashlib.sha256()
        for i, (_, text) in enumerate(group[1]):
            found.update((between if i else b"") + text.encode())
        return group[0], found.hexdigest()

    return rows.select(key, value).mapInArrow(digests, f"`{key}` long, sha256 string")
