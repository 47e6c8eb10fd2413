"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.lineage import saved


def join_hot(rows: DataFrame, key: str, one_per_key: DataFrame) -> DataFrame:
    """Join with a table that has one row per key, as in ``rows.join(one_per_key, key)``.

    The key is inverted on both sides: an aggregate would else keep its own
    partitioning, and Spark splits hot keys only when it shuffles both sides."""
    flip = lambda df: df.withColumn("_flipped", F.bitwise_not(key)).drop(key)
    joined = flip(rows).join(flip(one_per_key), "_flipped")
    return joined.withColumn(key, F.bitwise_not("_flipped")).drop("_flipped")


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for all ids in ``links``.

    ``links`` has two columns of longs.  Large stars and small stars alternate:
    each id hands its larger, then its smaller neighbours to the smallest one,
    until all links lead straight to the smallest id of their component.  The
    number of rounds grows with the logarithm of the longest path, and no round
    has more links than the one before."""
    a, b = links.columns
    edges = saved(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = join_hot(both, "u", least).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = join_hot(large, "u", least).where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = saved(small.unionByName(least.withColumnRenamed("m", "v")).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("v").alias("id")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        roots.withColumn("component", F.col("id"))
    )
