"""Forecast of each next page of a session from its earlier pages, by a tree of page histories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwise.session import checkpoint_root

#: What each level of the tree knows: the page before, the number of the step, and the pages before that.
LEVELS = [["back_1"], ["back_1", "step"], ["back_1", "step", "back_2"], ["back_1", "step", "back_2", "back_3"]]


def page_steps(sessions: DataFrame) -> DataFrame:
    """(session_id, start_time, step, next_page, back_1 .. back_3): one row per page of each distinct
    session, numbered from 1, and one for ``exit`` after the last.

    A null page type is ``unknown``; before the first page stands ``entry``.  Sessions without pages
    have no rows."""
    types = F.transform("page_views.page_type", lambda t: F.coalesce(t, F.lit("unknown")))
    paths = sessions.where(F.size("page_views") > 0).select("session_id", "start_time", types.alias("types")).distinct()
    steps = paths.select("*", F.posexplode(F.concat("types", F.array(F.lit("exit")))).alias("place", "next_page"))
    back = [F.coalesce(F.get("types", F.col("place") - n), F.lit("entry")).alias(f"back_{n}") for n in (1, 2, 3)]
    return steps.select("session_id", "start_time", (F.col("place") + 1).alias("step"), "next_page", *back)


def history_tree(steps: DataFrame, pages: list[str]) -> list[DataFrame]:
    """Per level of ``LEVELS`` a table of its histories, with the probability of each of ``pages`` to follow
    in ``level_<n>``.

    A history mixes its own counts with the forecast of the shorter one, which weighs as much as one
    observation per page.  It does so only where its counts fit the learned sessions better than the
    shorter one's forecast by more than their number of free values costs (half the logarithm of the
    observations for each); else it keeps the shorter one's forecast."""
    size = len(pages)
    counts = steps.groupBy(*LEVELS[-1], "next_page").agg(F.count("*").alias("n")).checkpoint()
    tables: list[DataFrame] = []
    for level, keys in enumerate(LEVELS):
        own = counts.groupBy(*keys).agg(
            F.array(*(F.sum(F.when(F.col("next_page") == p, F.col("n")).otherwise(0)).cast("double") for p in pages))
            .alias("seen"), F.sum("n").cast("double").alias("all"))
        shorter = F.col(f"level_{level - 1}") if level else _even(size)
        if level:
            own = own.join(tables[-1], LEVELS[level - 1])
        fit = F.zip_with("seen", shorter, lambda n, q: F.when(n > 0, n * F.log(n / (F.col("all") * q))).otherwise(0.0))
        gain = F.aggregate(fit, F.lit(0.0), lambda a, b: a + b)
        mixed = F.zip_with("seen", shorter, lambda n, q: (n + size * q) / (F.col("all") + size))
        better = gain > (size - 1) / 2 * F.log("all")
        tables.append(own.select(*keys, F.when(better, mixed).otherwise(shorter).alias(f"level_{level}")))
    return tables


def _even(size: int) -> Column:
    return F.array_repeat(F.lit(1.0 / size), size)


def next_page_forecast(spark: SparkSession, sessions: DataFrame, days: int = 7) -> DataFrame:
    """(session_id, step, next_page, probability, happened) for every step of the sessions of the last
    ``days`` days and every page type, learned from all earlier sessions.

    Only the page types, a few dozen names, come to Spark's driver.  Histories are looked up once
    each, not once per step.  A table without pages gives no rows."""
    checkpoint_root(spark)
    steps = page_steps(sessions)
    latest, pages = steps.agg(F.max("start_time"), F.sort_array(F.collect_set("next_page"))).first()
    if latest is None:
        return spark.createDataFrame([], "session_id string, step int, next_page string, probability double, happened boolean")
    cut = F.lit(latest - dt.timedelta(days=days))
    asked = steps.where(F.col("start_time") > cut)
    known = asked.select(*LEVELS[-1]).distinct()
    for keys, table in zip(LEVELS, history_tree(steps.where(F.col("start_time") <= cut), pages)):
        known = known.join(table, keys, "left")
    best = F.coalesce(*(f"level_{n}" for n in reversed(range(len(LEVELS)))), _even(len(pages)))
    chances = F.arrays_zip(F.array(*map(F.lit, pages)).alias("next_page"), best.alias("probability"))
    forecast = known.select(*LEVELS[-1], chances.alias("chances"))
    return (asked.withColumnRenamed("next_page", "came").join(forecast, LEVELS[-1])
            .select("session_id", "step", "came", F.inline("chances"))
            .select("session_id", "step", "next_page", "probability", (F.col("next_page") == F.col("came")).alias("happened")))
