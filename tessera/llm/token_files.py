"""Token-id files: a folder of compressed, checksummed frames in ascending document order.

The folder is Parquet and is written by Spark, so any store that Spark reaches
will do and a lost task leaves no half-written file. Each row is one frame of whole
documents, of about ``FRAME_IDS`` ids, with these columns (a small rest joins the last
frame, as few blocks take almost as long to code as many):

* ``shard, frame``: the frame's place in the order;
* ``doc_ids, lengths``: its documents, and the number of ids of each;
* ``symbols, shares``: the frame's distinct ids and their scaled frequencies, as
  little-endian unsigned 32-bit integers;
* ``blocks, checksums``: the code of every 4,096 ids, and its crc32.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.id_coder import decode_blocks, encode_blocks, order0_table
from tessera.llm.tokens import encoder, read_model
from tessera.llm.words import text_slices
from tessera.session import ship_package

FRAME_IDS = 3 << 20

_FRAMES = pa.schema([("shard", pa.int32()), ("frame", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                     ("symbols", pa.binary()), ("shares", pa.binary()), ("blocks", pa.list_(pa.binary())), ("checksums", pa.list_(pa.int64()))])
_FRAME_COLUMNS = ("shard int, frame int, doc_ids array<long>, lengths array<long>, symbols binary, shares binary, "
                  "blocks array<binary>, checksums array<long>")
_DOCUMENTS = pa.schema([("shard", pa.int32()), ("frame", pa.int32()), ("place", pa.int64()), ("doc_id", pa.int64()),
                        ("n_tokens", pa.int64()), ("ids", pa.binary())])


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every whole text (null counts as empty), add ``end_id``, and write the ids in ``doc_id`` order.

    ``path`` must not exist yet. Documents of equal ``doc_id`` come in any order, and null ids first.
    """
    ship_package(docs.sparkSession)
    model = read_model(tokenizer_file)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(lambda batches: _write(batches, model, end_id), _FRAME_COLUMNS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``shard, frame, place, doc_id, n_tokens, ids`` of every document; ``place`` counts the frame's ids before it.

    ``ids`` are little-endian unsigned 32-bit integers. A damaged block fails the read.
    """
    ship_package(spark)
    return spark.read.parquet(path).mapInArrow(_read, "shard int, frame int, place long, doc_id long, n_tokens long, ids binary")


def with_starts(documents: DataFrame, path: str) -> DataFrame:
    """Add ``start``, the number of ids in the files before each document that ``read_token_files`` gave."""
    sizes = documents.sparkSession.read.parquet(path).select("shard", "frame", F.expr("aggregate(lengths, 0L, (a, x) -> a + x)").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("shard").orderBy("frame").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n")).select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("first"))
    places = sizes.select("shard", "frame", before.alias("before")).join(shards, "shard")
    return documents.join(places, ["shard", "frame"]).withColumn("start", F.col("first") + F.col("before") + F.col("place")).drop("first", "before")


def _write(batches: Iterator[pa.RecordBatch], model: str, end_id: int) -> Iterator[pa.RecordBatch]:
    shard, frame = TaskContext.get().partitionId(), 0
    doc_ids, parts, lengths, held = [], [], [], 0
    full = None  # the last frame that is full, until it is known whether a small rest joins it

    def packed(doc_ids: list[int], parts: list[np.ndarray], lengths: list[int]) -> pa.RecordBatch:
        ids = np.concatenate(parts)
        symbols, shares = order0_table(ids)
        blocks, checksums = encode_blocks(ids, symbols, shares)
        row = [shard, frame, doc_ids, lengths, symbols.astype("<u4").tobytes(), shares.astype("<u4").tobytes(), blocks, checksums]
        return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, _FRAMES, strict=True)], schema=_FRAMES)

    with encoder(model) as pieces:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                tokens = pieces.encode(texts)
                parts.append(np.insert(tokens.ids, tokens.first[1:], end_id))
                doc_ids += batch.column("doc_id").slice(texts.first, len(texts)).to_pylist()
                lengths += (np.diff(tokens.first) + 1).tolist()
                held += len(parts[-1])
                if held >= FRAME_IDS:
                    if full:
                        yield packed(*full)
                        frame += 1
                    full = doc_ids, parts, lengths
                    doc_ids, parts, lengths, held = [], [], [], 0
    if full and held < FRAME_IDS // 2:
        doc_ids, parts, lengths = (x + y for x, y in zip(full, (doc_ids, parts, lengths), strict=True))
    elif full:
        yield packed(*full)
        frame += 1
    if parts:
        yield packed(doc_ids, parts, lengths)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            sizes = np.array(row["lengths"], np.int64)
            symbols, shares = (np.frombuffer(row[c], "<u4") for c in ("symbols", "shares"))
            ids = decode_blocks(row["blocks"], row["checksums"], int(sizes.sum()), symbols, shares).astype("<u4")
            ends = np.cumsum(sizes)
            values = [ids[e - n:e].tobytes() for e, n in zip(ends, sizes, strict=True)]
            n = len(sizes)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(n, row["shard"], np.int32)), pa.array(np.full(n, row["frame"], np.int32)), pa.array(ends - sizes),
                pa.array(row["doc_ids"], pa.int64()), pa.array(sizes), pa.array(values, pa.binary())], schema=_DOCUMENTS)
