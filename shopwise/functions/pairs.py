"""Pairs of elements inside one array, without a self-join.

A basket (an order's lines or a session's viewed products) is already one row.
It is sorted, split into one row per element, and each element is paired with
those after it, so no row ever holds more pairs than its basket has elements.
The only shuffle left is the final count per pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SORTED = "_sorted_basket"


def sorted_values(values: Column) -> Column:
    """The basket's non-null values in ascending order."""
    return F.array_sort(F.filter(values, lambda x: x.isNotNull()))


def _position_pairs(baskets: DataFrame, values: Column) -> DataFrame:
    """Columns ``a`` and ``b`` for every pair of positions of the sorted array ``values``, ``a`` first."""
    elements = baskets.select(values.alias(SORTED)).select(SORTED, F.posexplode(SORTED).alias("pos", "a"))
    return elements.select("a", F.explode(F.slice(SORTED, F.col("pos") + 2, F.size(SORTED))).alias("b"))


def explode_pairs(baskets: DataFrame, column: str, left: str = "product_1",
                  right: str = "product_2") -> DataFrame:
    """One row per pair of positions with different values in each basket of
    ``column`` (nulls dropped), as columns ``left`` < ``right``.  Equal values never pair with
    each other; a value on two positions pairs twice with every other value."""
    return (_position_pairs(baskets, sorted_values(F.col(column))).where(F.col("a") < F.col("b"))
            .select(F.col("a").alias(left), F.col("b").alias(right)))


def explode_weighted_pairs(baskets: DataFrame, column: str, left: str, right: str,
                           weight: str) -> DataFrame:
    """For baskets of ``struct(key, n)`` with unique keys: one row per pair of
    entries with ``left`` < ``right`` carrying ``n_left * n_right``."""
    return (_position_pairs(baskets, F.array_sort(F.col(column))).where(F.col("a.key") < F.col("b.key"))
            .select(F.col("a.key").alias(left), F.col("b.key").alias(right),
                    (F.col("a.n") * F.col("b.n")).alias(weight)))
