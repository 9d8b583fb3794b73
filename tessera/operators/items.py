"""Rankings of the rated items: by how well users rate them, and by occupation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ranking import user_groups

#: An item's score counts this many ratings of the overall mean besides its own.
DAMPING = 10


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """``user_id, item_id, rating``: each user's last rating of each item, rows without user or rating left out.

    The latest ``rated_at`` wins, then the latest ``loaded_at``, then the highest
    rating, so repeated rows and rows that were loaded late change nothing.
    """
    newest = F.max(F.struct("rated_at", "loaded_at", "rating"))["rating"].alias("rating")
    return ratings.where("user_id IS NOT NULL AND rating IS NOT NULL").groupBy("user_id", "item_id").agg(newest)


def items_by_rating(ratings: DataFrame, damping: int = DAMPING) -> DataFrame:
    """``item_id, n_users, mean_rating, score``, best score first.

    The score is the mean over the item's ratings and ``damping`` more that equal
    the mean of all, so that items with few ratings stay near it.
    """
    items = latest_ratings(ratings).groupBy("item_id").agg(F.count(F.lit(1)).alias("n_users"), F.sum("rating").alias("_total"))
    overall = items.agg(F.sum("_total") / F.sum("n_users")).scalar()
    mean = F.col("_total") / F.col("n_users")
    score = (F.col("n_users") * mean + damping * overall) / (F.col("n_users") + damping)
    return items.select("item_id", "n_users", mean.alias("mean_rating"), score.alias("score")).orderBy(F.desc("score"), "item_id")


def top_items_by_group(ratings: DataFrame, users: DataFrame, k: int = 10, group: str = "occupation") -> DataFrame:
    """``group, rank, item_id, n_ratings``: the ``k`` items that each group of users rates most often, ties to the lower id.

    Every pair of a rating and a users row with the same ``user_id`` counts. Ratings
    are counted per user and item before they meet the users, so a user with very
    many ratings brings one row per item to the join, and a users table with
    repeated rows multiplies counts, not rows. Null is a group of its own.
    """
    per_item = ratings.where("user_id IS NOT NULL").groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("_n"))
    pairs = per_item.join(user_groups(users, group=group), "user_id")
    counts = pairs.groupBy(group, "item_id").agg(F.sum(F.col("_n") * F.col("_m")).cast("bigint").alias("n_ratings"))
    best = Window.partitionBy(group).orderBy(F.desc("n_ratings"), "item_id")
    return counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(group, "rank", "item_id", "n_ratings")
