"""Items to recommend to each user, learned from which items the same users rate.

A user is judged by the most-rated items among those that they rated (at most
``ANCHORS`` are looked at in all). For each of these, the items that its raters rated most
are candidates, weighted by the share of raters. Only pairs with one of these
few items are counted, so a user who rated nearly everything costs a multiple of
their ratings, not their square. Users with too few candidates get the most-rated
items that they haven't rated.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ranking import with_position

#: Most-rated items whose raters are compared, and items remembered for each of them.
ANCHORS, RELATED = 100, 50


def rated_items(ratings: DataFrame, before: datetime | str | None = None) -> DataFrame:
    """Distinct ``user_id, item_id`` of all ratings, or of those given before a time; rows without a user are left out."""
    known = ratings.where("user_id IS NOT NULL")
    if before is not None:
        known = known.where(F.col("rated_at") < F.lit(before).cast("timestamp"))
    return known.select("user_id", "item_id").distinct()


def items_by_raters(rated: DataFrame) -> DataFrame:
    """``position, item_id, n_users`` of all items, the most-rated first and ties by the lower id."""
    counts = rated.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_users"))
    return with_position(counts, [F.desc("n_users"), F.col("item_id")])


def most_rated(rated: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, rank, item_id``: the ``k`` most-rated items that each user hasn't rated.

    In the order of ``items``, these are the first gaps between the positions that
    the user has rated, so no user is ever paired with all items.
    """
    after_last = rated.select("user_id").distinct().withColumn("position", F.lit(items.count() + 1))
    positions = rated.join(items, "item_id").select("user_id", "position").union(after_last)
    by_place = Window.partitionBy("user_id").orderBy("position")
    before = F.lag("position", 1, 0).over(by_place)
    gaps = positions.select("user_id", "position", before.alias("before"), (before - F.row_number().over(by_place) + 1).alias("found"))
    gaps = gaps.where((F.col("position") > F.col("before") + 1) & (F.col("found") < k))
    last = F.least(F.col("position") - 1, F.col("before") + k - F.col("found"))
    free = gaps.select("user_id", "found", F.posexplode(F.sequence(F.col("before") + 1, last)).alias("i", "position"))
    return free.join(items, "position").select("user_id", (F.col("found") + F.col("i") + 1).cast("int").alias("rank"), "item_id")


def recommend_items(rated: DataFrame, k: int = 10, anchors: int = ANCHORS, related: int = RELATED) -> DataFrame:
    """``user_id, rank, item_id``: ``k`` items for every user of ``rated_items`` that they haven't rated, best first.

    Users get fewer only if there are fewer such items.
    """
    items = items_by_raters(rated)
    top = items.where(F.col("position") <= anchors).select(F.col("item_id").alias("anchor"), F.col("n_users").alias("n_raters"))
    known = rated.join(F.broadcast(top), rated["item_id"] == top["anchor"]).groupBy("user_id").agg(F.collect_list("anchor").alias("anchors"))
    pairs = rated.join(known, "user_id").select(F.explode("anchors").alias("anchor"), "item_id").where("anchor != item_id")
    shares = pairs.groupBy("anchor", "item_id").agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(top), "anchor").withColumn(
        "share", F.col("n") / F.col("n_raters"))
    nearest = shares.withColumn("place", F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("n"), "item_id"))).where(
        F.col("place") <= related).select("anchor", "item_id", "share")

    wanted = known.select("user_id", F.explode("anchors").alias("anchor")).join(F.broadcast(nearest), "anchor")
    scores = wanted.groupBy("user_id", "item_id").agg(F.sum(F.col("share").cast("decimal(20,12)")).cast("double").alias("score"))
    new = scores.join(rated, ["user_id", "item_id"], "left_anti")
    # Most-rated items come after all candidates, which have scores above 0.
    rest = most_rated(rated, items, k).select("user_id", "item_id", (-F.col("rank")).cast("double").alias("score"))
    best = new.union(rest).groupBy("user_id", "item_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("user_id", "rank", "item_id")


def count_hits(recommended: DataFrame, ratings: DataFrame, since: datetime | str) -> int:
    """How many recommended items the same users rated from ``since`` on."""
    later = ratings.where(F.col("rated_at") >= F.lit(since).cast("timestamp")).select("user_id", "item_id").distinct()
    return recommended.join(later, ["user_id", "item_id"], "left_semi").count()


def compare_hits(ratings: DataFrame, cutoff: datetime | str, k: int = 10) -> dict[str, int]:
    """Hits after ``cutoff`` of what was learned before it: of the recommendations, and of the most-rated items for comparison."""
    rated = rated_items(ratings, cutoff)
    return {"recommended": count_hits(recommend_items(rated, k), ratings, cutoff),
            "most_rated": count_hits(most_rated(rated, items_by_raters(rated), k), ratings, cutoff)}
