"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``links``; a component is named by its smallest node.

    Alternates two steps until nothing changes: every node points its larger
    neighbours, then its smaller ones, at the smallest neighbour. The number of
    steps grows with the logarithm of the longest path. Each step's links are
    written to the shared checkpoint folder.
    """
    edges = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u != v")
    edges = _sized_anew(checkpoint(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()))
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = edges.join(least, "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")
        ).select("e.u", "e.v").where("u != v").distinct()
        edges = _sized_anew(checkpoint(edges))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots).distinct()


def _sized_anew(links: DataFrame) -> DataFrame:
    """The same rows without Spark's estimate of their size.

    A checkpoint keeps the estimate, and a join multiplies those of its sides. After some steps
    the estimate alone would be a number of millions of digits.
    """
    spark = links.sparkSession
    return DataFrame(spark._jsparkSession.createDataFrame(links._jdf.toJavaRDD(), links._jdf.schema()), spark)
