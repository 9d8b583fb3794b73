"""Splitting each user's ratings into visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def split_into_visits(ratings: DataFrame, longest_pause_seconds: int = 1800) -> DataFrame:
    """``user_id, started_at, ended_at, n_ratings, n_items``: one row per visit.

    A visit ends before a pause of more than ``longest_pause_seconds``. Rows without
    a user are left out; repeated rows and null ratings count.

    A user's rows are looked at day by day, so one with very many ratings is spread
    over as many tasks as days. What a day needs of the days before it, the last
    rating and the start of the visit it belonged to, comes from one row per user and day.
    """
    times = ratings.where("user_id IS NOT NULL").groupBy("user_id", "rated_at", "item_id").agg(F.count(F.lit(1)).alias("n"))
    times = times.withColumn("day", F.floor(F.unix_micros("rated_at") / 86_400_000_000))
    in_day = Window.partitionBy("user_id", "day").orderBy("rated_at")
    earlier_days = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)

    last = times.groupBy("user_id", "day").agg(F.max("rated_at").alias("last")).withColumn("last_before", F.max("last").over(earlier_days))
    placed = times.join(last.select("user_id", "day", "last_before"), ["user_id", "day"])
    before = F.coalesce(F.lag("rated_at").over(in_day), "last_before")
    pause = F.unix_micros("rated_at") - F.unix_micros(before)
    starts = F.when(before.isNull() | (pause > longest_pause_seconds * 1_000_000), F.col("rated_at"))
    marked = placed.withColumn("start", starts)

    began = marked.groupBy("user_id", "day").agg(F.max("start").alias("start")).withColumn("start_before", F.max("start").over(earlier_days))
    started = F.coalesce(F.max("start").over(in_day), "start_before")
    visits = marked.join(began.select("user_id", "day", "start_before"), ["user_id", "day"]).withColumn("started_at", started)
    items = visits.groupBy("user_id", "started_at", "item_id").agg(F.max("rated_at").alias("ended_at"), F.sum("n").alias("n"))
    return items.groupBy("user_id", "started_at").agg(
        F.max("ended_at").alias("ended_at"), F.sum("n").alias("n_ratings"), F.count(F.lit(1)).alias("n_items"))
