"""Data-quality views of the rating inputs: late rows and split occupation spellings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000


def late_ratings_by_delay(ratings: DataFrame) -> DataFrame:
    """``delay_days, n_ratings``: rating rows per whole days between ``rated_at`` and ``loaded_at``.

    The delay is floored, so a row loaded 23 hours after it was given has
    delay 0. Rows missing either time are not counted.
    """
    delay = F.floor(
        (F.unix_micros("loaded_at") - F.unix_micros("rated_at")).cast("double") / F.lit(float(MICROS_PER_DAY))
    ).cast("int")
    return (
        ratings.where(F.col("loaded_at").isNotNull() & F.col("rated_at").isNotNull())
        .groupBy(delay.alias("delay_days"))
        .agg(F.count(F.lit(1)).alias("n_ratings"))
    )


@F.pandas_udf(T.StringType())
def spelling_key(occupation: pd.Series) -> pd.Series:
    """The occupation in Unicode NFC form, without surrounding spaces, lower-cased."""
    return occupation.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip(" ").lower())


def occupation_variants(ranking: DataFrame) -> DataFrame:
    """Spellings of one occupation that a ranking counts apart.

    ``occupation_key, occupation, n_ratings, n_spellings, key_ratings`` for every
    occupation whose ``spelling_key`` it shares with another spelling. The
    ranking has one row per occupation, so the Python key runs once per
    distinct spelling, never per rating, and each key's window holds only its
    spellings.
    """
    keyed = ranking.where(F.col("occupation").isNotNull()).withColumn("occupation_key", spelling_key("occupation"))
    per_key = Window.partitionBy("occupation_key")
    return (
        keyed.select(
            "occupation_key",
            "occupation",
            "n_ratings",
            F.count(F.lit(1)).over(per_key).alias("n_spellings"),
            F.sum("n_ratings").over(per_key).cast("bigint").alias("key_ratings"),
        )
        .where(F.col("n_spellings") > 1)
    )
