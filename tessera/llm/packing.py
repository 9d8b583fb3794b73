"""Packing token sequences: texts share windows of a fixed length with little padding.

A text longer than a window fills whole windows first. What is left of each text
goes to a pool, from which windows are filled one at a time: the longest piece
first, then the multiset of other lengths whose sum comes closest to the space
that remains. That sum is found by dynamic programming over a bitset of
reachable sums, and traced back to counts per length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tessera.llm.tokens import encoder, read_model
from tessera.llm.words import text_slices
from tessera.session import ship_package

WINDOW = 4096
#: Ids of unfinished texts that a task gathers before it fills windows from them.
POOL_IDS = 4 << 20

COLUMNS = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """Every document's ids in pieces, each with its place in a sequence of at most ``window`` ids.

    A document's ids are those of its whole text (null counts as empty) and then
    ``end_id``. Returns ``doc_id, start`` (of the piece in its document),
    ``length, ids`` (little-endian unsigned 32-bit), ``doc_tokens, sequence_id,
    offset`` (of the piece in its sequence). Each partition fills its own
    sequences, so only the last one or two of a partition are padded by more than
    a few ids. Other columns of ``docs`` are ignored; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    model = read_model(tokenizer_file)
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _pack(batches, model, end_id, window), COLUMNS)


def _pack(batches: Iterator[pa.RecordBatch], model: str, end_id: int, window: int) -> Iterator[pa.RecordBatch]:
    sequence = TaskContext.get().partitionId() << 32
    pool: dict[int, list[tuple]] = defaultdict(list)
    pooled = 0
    with encoder(model) as pieces:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                tokens = pieces.encode(texts)
                doc_ids = batch.column("doc_id").slice(texts.first, len(texts)).to_pylist()
                rows = []
                for i, doc in enumerate(doc_ids):
                    ids = np.append(tokens.ids[tokens.first[i]:tokens.first[i + 1]], np.uint32(end_id)).astype("<u4").tobytes()
                    n = len(ids) // 4
                    for start in range(0, n - window + 1, window):
                        rows.append((doc, start, window, ids[4 * start:4 * (start + window)], n, sequence, 0))
                        sequence += 1
                    if rest := n % window:
                        pool[rest].append((doc, n - rest, rest, ids[4 * (n - rest):], n))
                        pooled += rest
                yield _rows(rows)
                if pooled >= POOL_IDS:
                    rows, sequence, pooled = _fill(pool, window, sequence, pooled, pooled // 16)
                    yield _rows(rows)
    rows, *_ = _fill(pool, window, sequence, pooled, 0)
    yield _rows(rows)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    kinds = [pa.binary() if c.endswith("binary") else pa.int64() for c in COLUMNS.split(", ")]
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def _fill(pool: dict[int, list[tuple]], window: int, sequence: int, pooled: int, keep: int) -> tuple[list[tuple], int, int]:
    """Fill windows from the pool until about ``keep`` ids are left in it."""
    rows = []
    counts = {n: len(pool[n]) for n in sorted(pool, reverse=True)}
    while pooled > keep:
        longest = next(iter(counts))
        counts[longest] -= 1
        offset = 0
        chosen = closest_sum(counts, window - longest)
        for n in chosen:
            counts[n] -= 1
        for n in [longest, *chosen]:
            rows.append((*pool[n].pop(), sequence, offset))
            offset += n
            if not pool[n]:
                del pool[n], counts[n]
        sequence, pooled = sequence + 1, pooled - offset
    return rows, sequence, pooled


def closest_sum(counts: dict[int, int], space: int) -> list[int]:
    """Lengths, each used at most ``counts[length]`` times, whose sum is the largest up to ``space``.

    Bit s of ``reached`` says that some multiset sums to s. Copies of a length
    are added in bundles of 1, 2, 4, ... and every step is remembered, so that
    the best sum can be traced back. Nothing is added once the space can be filled.
    """
    within = (1 << (space + 1)) - 1
    reached, steps = 1, []
    for n in sorted(counts, reverse=True):
        if reached >> space & 1:
            break
        if n > space:
            continue
        left, bundle = min(counts[n], space // n), 1
        while left and not reached >> space & 1:
            bundle = min(bundle, left)
            steps.append((n, bundle, reached))
            reached |= (reached << (n * bundle)) & within
            left, bundle = left - bundle, 2 * bundle
    total, chosen = reached.bit_length() - 1, []
    for n, bundle, before in reversed(steps):
        if not before >> total & 1:
            chosen += [n] * bundle
            total -= n * bundle
    return chosen
