"""Exact top-k search by inner product over blocks of vectors.

Vectors lie in blocks that know the largest and smallest value of each component.
These give an upper bound for every score in a block. A query visits the blocks in
the order of their bounds and stops once the next bound is below its k-th score, so
the result is the same as that of comparing with every vector.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ship_package

BLOCK_VECTORS = 128
#: Vectors and queries that one task holds at a time.
SHARD_VECTORS, BATCH_QUERIES = 16384, 2048

_NOTHING = np.iinfo(np.int64).min
_FOUND = "query_id long, vec_id long, score long"


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` best vectors, fewer if there are fewer.

    Both tables have ``vec_id`` and ``vector``, an array of integers. A query is
    not compared with the vector of its own ``vec_id``. Vectors of another length
    than the query's, null ones and those holding a null take no part. Ties go to
    the smaller ``vec_id``. Scores must fit into 64 bits.
    """
    ship_package(vectors.sparkSession)
    queries, vectors = (t.where("vec_id is not null and vector is not null and not exists(vector, x -> x is null)").select("vec_id", "vector")
                        for t in (queries, vectors))
    batches = max(1, -(-queries.count() // BATCH_QUERIES))
    shards = max(1, -(-vectors.count() // SHARD_VECTORS))
    some = F.pmod(F.xxhash64("vec_id"), F.lit(batches)).cast("int")
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    asked = queries.select(some.alias("batch"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "vec_id", "vector")
    held = vectors.select(F.explode(F.sequence(F.lit(0), F.lit(batches - 1))).alias("batch"), shard.alias("shard"), "vec_id", "vector")
    found = asked.groupBy("batch", "shard").cogroup(held.groupBy("batch", "shard")).applyInArrow(lambda q, v: _search(q, v, k), _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    found = [[], [], []]
    ours, theirs = _by_length(queries), _by_length(vectors)
    for size in ours.keys() & theirs.keys():
        ids, scores = search_blocks(*ours[size], *theirs[size], k)
        real = scores != _NOTHING
        found[0].append(np.repeat(ours[size][0], k)[real.ravel()])
        found[1].append(ids[real])
        found[2].append(scores[real])
    return pa.table({name: np.concatenate(part) if part else np.zeros(0, np.int64) for name, part in zip(("query_id", "vec_id", "score"), found, strict=True)})


def _by_length(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors, in the order of the ids, for every length of vector."""
    table = table.sort_by("vec_id").combine_chunks()
    ids, lists = table["vec_id"].to_numpy(), table["vector"].combine_chunks()
    if not len(ids):
        return {}
    lengths, values = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy(zero_copy_only=False)
    return {int(n): (ids[lengths == n], values[np.repeat(lengths == n, lengths)].reshape(-1, n)) for n in np.unique(lengths)}


def search_blocks(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of each query's ``k`` best vectors; places without one have the lowest score there is."""
    largest = max(1, int(np.abs(queries).max(initial=0))) * max(1, int(np.abs(vectors).max(initial=0))) * max(1, queries.shape[1])
    if largest < 1 << 53:  # sums are exact in floating point, which multiplies matrices much faster
        queries, vectors = queries.astype(np.float64), vectors.astype(np.float64)
    first = np.arange(0, len(ids), BLOCK_VECTORS)
    above, below = np.maximum.reduceat(vectors, first), np.minimum.reduceat(vectors, first)
    bounds = np.maximum(queries, 0) @ above.T + np.minimum(queries, 0) @ below.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    best = np.full((len(queries), k), _NOTHING)
    asking = np.arange(len(queries))
    for visit in range(len(first)):
        block = order[asking, visit]
        asking = asking[bounds[asking, block] >= best[asking, -1]]
        if not len(asking):
            break
        block = order[asking, visit]
        for b in np.unique(block):
            who, these = asking[block == b], slice(first[b], first[b] + BLOCK_VECTORS)
            scores = (queries[who] @ vectors[these].T).astype(np.int64)
            scores[query_ids[who][:, None] == ids[these]] = _NOTHING
            every = np.concatenate([best[who], scores], axis=1)
            names = np.concatenate([best_ids[who], np.broadcast_to(ids[these], scores.shape)], axis=1)
            top = np.lexsort((names, ~every), axis=1)[:, :k]
            best[who], best_ids[who] = np.take_along_axis(every, top, 1), np.take_along_axis(names, top, 1)
    return best_ids, best
