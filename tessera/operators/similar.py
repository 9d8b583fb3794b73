"""Items that the same users rated.

Comparing all items of every user costs the square of the user's items, and one user
may have rated most of them. So the users with the most items make no pairs: each
item carries a bit for every one of them, and pairs are counted from the other users
only, to which the shared bits are added. Items that share nobody else come from short
lists instead. For a given number of shared bits, those with the fewest raters are the
most similar ones, so the first few of each list are enough for an exact result.

There may still be far more pairs than ratings. So items are dealt into blocks, and every two
blocks meet in one task, which gets the users' items in both, counts the pairs one item at
a time and gives only the most similar ones. What is shuffled grows with the ratings, not the pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint, ship_package

#: Users with the most items that get a bit; the lists have at most 2 ** BUSIEST * BUSIEST * (k + 1) rows.
BUSIEST = 8
#: An item pair's similarity counts this many raters that they don't share besides their own.
DAMPING = 10
#: Least number of blocks of items, and ratings of one block.
BLOCKS, BLOCK_RATINGS = 8, 4_000_000
#: Pairs that a task counts at a time.
PAIRS_AT_ONCE = 1 << 20


def similar_items(rated: DataFrame, k: int = 10, damping: int = DAMPING, busiest: int = BUSIEST) -> DataFrame:
    """``item_id, rank, similar_item_id, n_common, similarity``: for every item the ``k`` that most share its raters.

    ``rated`` has distinct ``user_id, item_id`` without nulls, as
    ``tessera.operators.recommend.rated_items`` gives. Items are related if two users at
    least rated both. The similarity is the share of these among the users who
    rated either item and ``damping`` more; ties go to the lower item id. Items
    without a related one give no row.
    """
    # The joins would leave out null items anyway. Here, it lets all of them share one shuffle of the ratings.
    rated = rated.where("item_id IS NOT NULL")
    most = rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).orderBy(F.desc("_n"), "user_id").limit(busiest)
    place = F.row_number().over(Window.orderBy(F.desc("_n"), "user_id")) - 1
    bits = F.broadcast(most.withColumn("_place", place).select("user_id", F.expr("shiftleft(1, _place)").alias("bit")))
    marked = rated.join(bits, "user_id", "left")
    # Items with one rater share no two.
    items = marked.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("bit"), F.lit(0)).cast("int").alias("bits")).where("n > 1")
    items = checkpoint(items)
    n_ratings = items.agg(F.sum("n")).first()[0] or 0

    others = marked.where("bit IS NULL").select("user_id", "item_id")
    by_bits = _by_bits(items, k, busiest).select(
        F.col("a.item_id").alias("item_id"), F.col("b.item_id").alias("similar_item_id"), (F.col("a.n") + F.col("b.n")).alias("n_both"), "n_common")
    found = _by_blocks(others, items, k, damping, max(BLOCKS, math.ceil(n_ratings / BLOCK_RATINGS))).union(by_bits)

    pairs = found.withColumn("similarity", F.col("n_common") / (F.col("n_both") - F.col("n_common") + damping))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("similarity"), "similar_item_id"))
    # A pair is found twice at most: with all users that it shares, and with the busiest ones only.
    pairs = pairs.withColumn("rank", rank).where(F.col("rank") <= 2 * k).groupBy("item_id", "similar_item_id").agg(
        F.max("n_common").alias("n_common"), F.max("similarity").alias("similarity"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "similar_item_id", "n_common", "similarity")


def _by_blocks(others: DataFrame, items: DataFrame, k: int, damping: int, blocks: int) -> DataFrame:
    """``item_id, similar_item_id, n_both, n_common``: for every item the ``k`` most similar ones of each block that share one of the ``others``."""
    ship_package(items.sparkSession)
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int"))
    items = items.withColumn("place", F.row_number().over(Window.partitionBy("block").orderBy("item_id")) - 1)
    of_user = others.join(items.select("item_id", "block", "place"), "item_id").repartition("user_id").groupBy("user_id", "block").agg(
        F.sort_array(F.collect_list("place")).alias("places")).groupBy("user_id").agg(F.collect_list(F.struct("block", "places")).alias("lists"))
    two = of_user.select("lists", F.explode("lists").alias("a")).select("a", F.explode("lists").alias("b"))
    two = two.where("a.block < b.block OR a.block = b.block AND size(a.places) > 1")
    rated = two.select((F.col("a.block") * blocks + F.col("b.block")).alias("part"), F.col("a.places").alias("a"), F.col("b.places").alias("b"))
    meets = items.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    meets = meets.withColumn("part", F.least("block", "other") * blocks + F.greatest("block", "other")).drop("other")
    # Few bytes make many pairs, so tasks shouldn't be merged for their small input.
    tasks = blocks * (blocks + 1) // 2
    return rated.repartition(tasks, "part").groupBy("part").cogroup(meets.repartition(tasks, "part").groupBy("part")).applyInArrow(
        lambda users, both: _most_similar(users, both, k, damping, blocks), "item_id long, similar_item_id long, n_both long, n_common long")


def _most_similar(users: pa.Table, items: pa.Table, k: int, damping: int, blocks: int) -> pa.Table:
    """The ``k`` most similar items in the other block for every item of two blocks."""
    found = [np.zeros((4, 0), np.int64)]
    if len(users):
        block, part = items["block"].to_numpy(), items["part"][0].as_py()
        a, b = (items.filter(pa.array(block == x)).sort_by("place") for x in divmod(part, blocks))
        lists = [users[side].combine_chunks() for side in "ab"]
        found += _one_way(*lists, a, b, k, damping)
        if part // blocks != part % blocks:
            found += _one_way(*lists[::-1], b, a, k, damping)
    return pa.table(dict(zip(("item_id", "similar_item_id", "n_both", "n_common"), np.concatenate(found, axis=1), strict=True)))


def _one_way(of_a: pa.ListArray, of_b: pa.ListArray, a: pa.Table, b: pa.Table, k: int, damping: int) -> list[np.ndarray]:
    (a_id, a_n, a_bits), (b_id, b_n, b_bits) = ([t[c].to_numpy() for c in ("item_id", "n", "bits")] for t in (a, b))
    places, others = of_a.flatten().to_numpy(), of_b.flatten().to_numpy()
    user = np.repeat(np.arange(len(of_a)), of_a.value_lengths().to_numpy())[np.argsort(places, kind="stable")]
    raters = np.concatenate([[0], np.cumsum(np.bincount(places, minlength=len(a)))])
    lengths = of_b.value_lengths().to_numpy().astype(np.int64)
    starts, found = np.cumsum(lengths) - lengths, []
    for item in np.flatnonzero(np.diff(raters)):
        mine = user[raters[item]:raters[item + 1]]
        ends = np.cumsum(lengths[mine])
        if ends[-1] < len(b):
            near, common = np.unique(others[_runs(starts[mine], lengths[mine])], return_counts=True)
        else:
            common = np.zeros(len(b), np.int64)
            cuts = np.searchsorted(ends, np.arange(PAIRS_AT_ONCE, ends[-1], PAIRS_AT_ONCE))
            for some in np.split(mine, cuts):
                common += np.bincount(others[_runs(starts[some], lengths[some])], minlength=len(b))
            near = np.flatnonzero(common)
            common = common[near]
        common = common + np.bitwise_count(b_bits[near] & a_bits[item])
        related = (common > 1) & (b_id[near] != a_id[item])
        near, common = near[related], common[related]
        both = a_n[item] + b_n[near]
        similarity = common / (both - common + damping)
        if len(near) > k:
            best = similarity >= np.partition(similarity, -k)[-k]
            near, common, both, similarity = near[best], common[best], both[best], similarity[best]
        first = np.lexsort((b_id[near], -similarity))[:k]
        found.append(np.stack([np.full(len(first), a_id[item]), b_id[near[first]], both[first], common[first]]))
    return found


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all runs, one after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def _by_bits(items: DataFrame, k: int, busiest: int) -> DataFrame:
    """``a, b, n_common``: for every item and number of shared bits, the ``k`` others with the fewest raters.

    An item that shares other users too is more similar than its place in the list
    says, so it never pushes out one that belongs to the best ``k``.
    """
    fewest = [F.col("b.n"), F.col("b.item_id")]
    several = items.where("bit_count(bits) > 1").select(F.struct("item_id", "n", "bits").alias("a"))
    of_bits = several.withColumnRenamed("a", "b").withColumn("place", F.row_number().over(Window.partitionBy("b.bits").orderBy(*fewest)))
    short = of_bits.where(F.col("place") <= k + 1).select("b", F.explode(F.sequence(F.lit(1), F.lit((1 << busiest) - 1))).alias("bits"))
    shared = short.withColumn("n_common", F.expr("bit_count(bits & b.bits)").cast("long")).where("n_common > 1")
    place = F.row_number().over(Window.partitionBy("bits", "n_common").orderBy(*fewest))
    lists = shared.withColumn("place", place).where(F.col("place") <= k + 1).drop("place")
    return several.join(F.broadcast(lists), F.col("a.bits") == F.col("bits")).where("a.item_id != b.item_id").select("a", "b", "n_common")
