"""Mixing sources to target weights by repeating or thinning out their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint

#: Draws of which each source takes the one that comes nearest to its target.
DRAWS = 64
#: Most times that a document may appear in the mix.
MOST_REPEATS = 3


def word_count(text: str | Column = "text") -> Column:
    """Number of runs of characters other than the space and 0x09-0x0D; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_rates(sizes: DataFrame, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """``source, source_size, target, rate`` for a table of ``source, size, weight`` with one row per source.

    The total size is shared out by weight. No source gets more than
    ``most_repeats`` times its size; what it can't take is shared by weight among
    the others. Sources that reach their limit are those with the least size per
    weight, so running sums in that order find where the limit stops to bind.
    """
    at_limit = F.col("size") * F.lit(float(most_repeats))
    order = Window.orderBy(at_limit / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("size").over(everything) - F.coalesce(F.sum(at_limit).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = sizes.withColumn("level", left / weight_left).withColumn("reach", at_limit / F.col("weight"))
    level = level.withColumn("common", F.min(F.when(F.col("level") <= F.col("reach"), F.struct("reach", "level"))).over(everything)["level"])
    target = F.least(at_limit, F.col("common") * F.col("weight"))
    return level.select("source", F.col("size").alias("source_size"), F.coalesce(target, F.lit(0.0)).alias("target")).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))


def cycle_weights(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources, in the order of their names with null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def _copies(rate: Column, draw: Column | int, seed: int) -> Column:
    """Copies of a document in one draw: the whole part of the rate, and one more with the rest as its probability."""
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed), F.lit(draw) if isinstance(draw, int) else draw), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: float = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """``docs`` with each row's part in the mix: ``size, source_size, target, copies``.

    A source's repetition rate is its target over its size in words. Each of its
    documents appears floor(rate) times, and once more with the remaining
    fraction as the probability, decided by a hash of ``doc_id`` and ``seed``, so
    reruns agree. A few long documents could take a small source far off its target,
    so ``DRAWS`` such hashes are tried, and each source uses the one that takes
    it nearest. Documents of null source form a source of their own; a null
    text has size 0; rows of equal ``doc_id`` and source are repeated alike. ``docs``
    needs ``doc_id, text, source``; its other columns stay, apart from any named like the
    added ones.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    sizes = checkpoint(docs.select("doc_id", "source", word_count().alias("size")))
    rates = source_rates(cycle_weights(sizes.groupBy("source").agg(F.sum("size").alias("size")), weights), most_repeats)
    rates = checkpoint(rates.select(F.struct("source", "source_size", "target", "rate").alias("_mix")))
    same = F.col("source").eqNullSafe(F.col("_mix.source"))
    taken = [F.sum(F.col("size") * _copies(F.col("_mix.rate"), draw, seed)) for draw in range(DRAWS)]
    off = [F.struct(F.abs(t - F.first("_mix.target")).alias("off"), F.lit(draw).alias("draw")) for draw, t in enumerate(taken)]
    drawn = sizes.join(rates, same).groupBy("_mix").agg(F.array_min(F.array(*off))["draw"].alias("_draw"))
    return docs.join(drawn, same).select(
        *(docs[c] for c in docs.columns), word_count(docs["text"]).alias("size"), F.col("_mix.source_size").alias("source_size"),
        F.col("_mix.target").alias("target"), _copies(F.col("_mix.rate"), F.col("_draw"), seed).alias("copies"))
