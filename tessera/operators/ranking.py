"""Count ratings per occupation and rank the groups.

The count joins every rating to every users row with the same key, so a user
listed twice counts twice and a rating of an unknown user vanishes. Instead of
joining rating rows to users rows and then grouping, ``occupation_counts``
counts ratings per key first and multiplies by the number of users rows per
(key, occupation). The result is the same, but:

* the rating side shrinks to one row per user key before any shuffle, with
  partial aggregation in every map task, so a key holding a third of all
  ratings costs one row per task instead of a third of the join;
* the join then matches one count row per key, so no key can make a join
  partition grow with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint


def count_by_key(keys: DataFrame, key: str = "user_id", name: str = "n_ratings") -> DataFrame:
    """``key, name``: the number of rows per key; repeated rows count every time."""
    return keys.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def user_groups(users: DataFrame, key: str = "user_id", group: str = "occupation") -> DataFrame:
    """``key, group, _m``: how many users rows carry each (key, group); NULL keys dropped."""
    return users.where(F.col(key).isNotNull()).groupBy(key, group).agg(F.count(F.lit(1)).alias("_m"))


def counts_by_group(
    rating_keys: DataFrame, groups: DataFrame, key: str = "user_id", group: str = "occupation"
) -> DataFrame:
    """``group, n_ratings`` from rating keys and the ``user_groups`` of the users table."""
    per_key = rating_keys.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    # The many-rows-per-key side streams; the one-row-per-key side is the one buffered.
    pairs = groups.join(per_key, key, "inner")
    return pairs.groupBy(group).agg(F.sum(F.col("_n") * F.col("_m")).cast("bigint").alias("n_ratings"))


def occupation_counts(
    rating_keys: DataFrame,
    users: DataFrame,
    key: str = "user_id",
    group: str = "occupation",
) -> DataFrame:
    """``group, n_ratings``: the number of (rating, users row) pairs with equal key.

    ``rating_keys`` needs a ``key`` column, ``users`` columns ``key`` and
    ``group``. Keys compare as exact text; a NULL key never matches. NULL groups
    form one group. Groups with no pair are absent.
    """
    return counts_by_group(rating_keys, user_groups(users, key, group), key, group)


def rank_order(group: str = "occupation", count: str = "n_ratings") -> list[Column]:
    """Ranking order: count descending, then group ascending by code point, NULL last."""
    return [F.col(count).desc(), F.col(group).asc_nulls_last()]


def ranked(ranking: DataFrame, group: str = "occupation", count: str = "n_ratings") -> DataFrame:
    """The ranking sorted in ranking order (a range-partitioned distributed sort)."""
    return ranking.orderBy(*rank_order(group, count))


def top_k(ranking: DataFrame, k: int = 10, group: str = "occupation", count: str = "n_ratings") -> DataFrame:
    """``rank, group, count`` of the first ``k`` groups in ranking order.

    Planned as a top-k (each task keeps its best ``k`` rows), so only ``k`` rows
    per task cross the network. Ties are broken by the group name, so the cut is
    fully determined.
    """
    best = ranking.orderBy(*rank_order(group, count)).limit(k)
    numbered = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(*rank_order(group, count))).cast("int")
    )
    return numbered.select("rank", group, count)


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` plus a 1-based ``name`` column numbering its rows in ``order``.

    A distributed row numbering: the rows are range-sorted, every row takes its
    index inside its sorted partition, and each partition adds the row count
    of the partitions before it. Only one row per partition is gathered, so no
    task or driver ever holds the whole table. The sorted rows are
    checkpointed first so that both uses of them see the same partitioning.
    """
    row_id = "_row_id"
    tagged = checkpoint(df.orderBy(*order).withColumn(row_id, F.monotonically_increasing_id()))
    part = F.shiftright(F.col(row_id), 33)
    index = F.col(row_id).bitwiseAND(F.lit((1 << 33) - 1))
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    # One row per partition of the sorted data: bounded by the partition count.
    joined = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    position = (F.col("_offset") + index + 1).cast("int").alias(name)
    return joined.select(position, *[F.col(c) for c in df.columns])


def ranks_without_one_user(rating_keys: DataFrame, users: DataFrame, key: str = "user_id", group: str = "occupation") -> DataFrame:
    """``group, n_ratings, rank, best_rank, worst_rank``: how far each group's rank hangs on a single user.

    The best and worst rank are taken over the full ranking and those that leave one
    user out. A group left without ratings stays, with 0. Of the users with one
    group, only the one with the most ratings in it can set an extreme, so no more than
    one per group is tried, besides those listed with several groups.
    """
    per_key = count_by_key(rating_keys.where(F.col(key).isNotNull()), key, "_n")
    shares = user_groups(users, key, group).join(per_key, key).select(key, group, (F.col("_n") * F.col("_m")).alias("_share"))
    counts = shares.groupBy(group).agg(F.sum("_share").cast("bigint").alias("n_ratings"))
    ranking = with_position(counts, rank_order(group), "rank")

    names = ranking.select("rank", F.col(group).alias("_group"))
    placed = shares.join(names, F.col(group).eqNullSafe(F.col("_group"))).select(key, "rank", "_share")
    lost = placed.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("rank", "_share"))).alias("_lost"))
    alone = lost.where(F.size("_lost") == 1).select(key, F.explode("_lost").alias("rank", "_share"))
    largest = alone.groupBy("rank").agg(F.max(F.struct("_share", key)).alias("_top"))
    tried = lost.where(F.size("_lost") > 1).union(largest.select(f"_top.{key}", F.create_map("rank", "_top._share")))

    # Groups before the user's first one keep their rank.
    first = F.array_min(F.map_keys("_lost"))
    left = tried.select(key, "_lost", first.alias("_first"), F.explode(F.sequence(first, F.lit(ranking.count()).cast("int"))).alias("rank")).join(ranking, "rank")
    left = left.withColumn("_left", F.col("n_ratings") - F.coalesce(F.col("_lost")[F.col("rank")], F.lit(0)))
    again = F.col("_first") - 1 + F.row_number().over(Window.partitionBy(key).orderBy(*rank_order(group, "_left")))
    extremes = left.select("rank", again.alias("_again")).groupBy("rank").agg(F.min("_again").alias("_best"), F.max("_again").alias("_worst"))
    return ranking.join(extremes, "rank", "left").select(
        group, "n_ratings", "rank", F.least("rank", "_best").alias("best_rank"), F.greatest("rank", "_worst").alias("worst_rank"))
