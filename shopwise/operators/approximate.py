"""Cheaper answers for very large tables: sketches, pruning and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwise.functions.pairs import explode_pairs
from shopwise.operators.affinity import PAIR_KEYS, session_views
from shopwise.operators.dimensions import user_countries
from shopwise.operators.ordered import numbered

# Rank accuracy of the duration quantiles (relative rank error 1 / accuracy).
QUANTILE_ACCURACY = 10_000


def approx_country_buyers(purchases: DataFrame, users: DataFrame) -> DataFrame:
    """Orders and buyers per buyer country.  Orders are rolled up per buyer before the join (a
    buyer with a huge share of the orders becomes one row), so buyers are simply counted, which
    is exact and cheaper than a sketch."""
    per_buyer = (purchases.select("transaction_id", "user_id").distinct()
                 .groupBy("user_id").agg(F.count("*").alias("n")))
    return (per_buyer.join(user_countries(users), "user_id")
            .groupBy("country")
            .agg(F.sum("n").cast("long").alias("orders"), F.count("*").alias("est_buyers")))


def approx_duration_quantiles(sessions: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact session count and approximate 50th, 90th and 99th percentile
    duration per device type (Greenwald-Khanna summaries merged across tasks)."""
    s = sessions.select("session_id", F.col("device_profile.type").alias("device_type"),
                        "duration_seconds").distinct()
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy)
    return (s.groupBy("device_type").agg(F.count("*").alias("sessions"), q.alias("q"))
            .select("device_type", "sessions", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))


# Products a summary tracks: estimates are off by at most 3.5 / TRACKED of all views.
TRACKED = 10_000


def approx_top_viewed_products(page_hits: DataFrame, k: int = 20, tracked: int = TRACKED) -> DataFrame:
    """The ``k`` most viewed products from the hit feed in bounded memory: every task summarises
    its views in at most about ``tracked`` counters, and the summaries are merged."""
    views = (page_hits.where((F.col("page_type") == "product_detail") & F.col("product_id").isNotNull())
             .select("hit_id", "product_id").distinct())
    top = views.select(F.expr(f"approx_top_k(product_id, {k}, {tracked})").alias("top")).select(F.inline("top"))
    order = [F.desc("count"), F.asc("item")]
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      F.col("item").alias("product_id"), F.col("count").alias("est_views"))


#: Buckets that pairs are first counted in: the list of frequent ones stays under 16 MB.
PAIR_BUCKETS = 1 << 20


def approx_co_view(sessions: DataFrame, min_count: int = 100) -> DataFrame:
    """Co-view counts of the pairs viewed together in at least ``min_count`` sessions.

    Pairs are first counted by a hash in a fixed number of buckets.  A pair cannot reach
    ``min_count`` in a bucket that does not, so only pairs of the other buckets are shuffled
    and counted one by one.  Those counts are exact.
    """
    bucket = F.pmod(F.hash(*PAIR_KEYS), F.lit(PAIR_BUCKETS)).alias("_bucket")
    pairs = explode_pairs(session_views(sessions), "viewed_products").select("*", bucket)
    frequent = pairs.groupBy("_bucket").count().where(F.col("count") >= min_count).select("_bucket")
    return (pairs.join(F.broadcast(frequent), "_bucket", "left_semi")
            .groupBy(*PAIR_KEYS).agg(F.count("*").alias("est_viewed_together"))
            .where(F.col("est_viewed_together") >= min_count))


def smallest_ids_bound(spark: SparkSession, ids: DataFrame, column: str, fraction_pct: int = 5) -> str | None:
    """The greatest of the ``fraction_pct`` percent smallest distinct ids (at least one), in plain
    string order; null without ids.  Ids are numbered with a distributed sort."""
    ranked = numbered(spark, ids.select(column).distinct(), [column], name="_rank")
    keep = max(1, ranked.count() * fraction_pct // 100)
    found = ranked.where(F.col("_rank") == keep).first()
    return found and found[column]


def sampled_co_view(spark: SparkSession, sessions: DataFrame, fraction_pct: int = 5) -> DataFrame:
    """Co-view counts within a fixed sample: the sessions whose ids are the
    smallest ``fraction_pct`` percent (ids are random, so this is uniform and
    the same on every run).  The scan reads only sessions up to the last such id."""
    bound = smallest_ids_bound(spark, sessions, "session_id", fraction_pct)
    return (explode_pairs(session_views(sessions.where(F.col("session_id") <= F.lit(bound))), "viewed_products")
            .groupBy(*PAIR_KEYS).agg(F.count("*").alias("times_viewed_together")))
