"""Connected components of an edge table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwise.llm.tables import stored


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b): the smallest node reachable.

    Each round links every node to the smallest node next to it, first among larger neighbours,
    then among smaller ones, until each component is one star; the number of rounds grows with
    the logarithm of the longest path.  Minima are combined before each shuffle, and joins on a
    hub are ordinary equi-joins that adaptive execution can split.  Null ends, loops and repeated
    edges add nothing; without edges the result is empty."""
    stars = stored(spark, edges.where("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "edges")
    state = _fingerprint(stars)
    while state[0]:
        both = stars.select(F.col("high").alias("a"), F.col("low").alias("b")).unionAll(
            stars.select(F.col("low").alias("a"), F.col("high").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("high"), F.col("m").alias("low"))
                 .distinct())
        least = large.groupBy("high").agg(F.min("low").alias("m"))
        small = large.join(least, "high").select(F.explode(F.array(
            F.struct(F.col("high"), F.col("m").alias("low")),
            F.struct(F.col("low").alias("high"), F.col("m").alias("low")))).alias("e")).select("e.*")
        stars = stored(spark, small.where("high <> low").distinct(), "edges")
        before, state = state, _fingerprint(stars)
        if state == before:
            break
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(
        stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and order-free checksum: equal for equal edge sets."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
