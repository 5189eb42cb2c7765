"""Approximate, sampled, flow and predictive jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwise.operators import approximate, flow, forecast, models
from shopwise.session import new_output_dir
from shopwise.sources.tables import read_table


def approx_country_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_country_buyers(read_table(spark, data_dir, "purchases"),
                                             read_table(spark, data_dir, "users"))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_duration_quantiles(read_table(spark, data_dir, "sessions"))


def approx_top_viewed_products(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return approximate.approx_top_viewed_products(read_table(spark, data_dir, "page_hits"), k)


def approx_co_view(spark: SparkSession, data_dir: str, min_count: int = 100) -> DataFrame:
    return approximate.approx_co_view(read_table(spark, data_dir, "sessions"), min_count)


def sampled_co_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.sampled_co_view(spark, read_table(spark, data_dir, "sessions"))


def page_flow_steady_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return flow.page_flow_steady_state(spark, read_table(spark, data_dir, "sessions"))


def session_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the session features, then train on most sessions and score the others."""
    path = new_output_dir(spark, "session_features")
    models.session_features(*[read_table(spark, data_dir, t) for t in ("sessions", "purchases", "users")]
                            ).write.parquet(path)
    return models.session_conversion_model(spark.read.parquet(path))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's daily units for the next week from its daily sales."""
    return models.product_demand_forecast(read_table(spark, data_dir, "purchases"))


def next_page_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each next page of the last week's sessions from their earlier pages."""
    return forecast.next_page_forecast(spark, read_table(spark, data_dir, "sessions"))


# Reference SQL (DuckDB) used by the tests.
APPROX_CO_VIEW_SQL = """
WITH s AS (SELECT DISTINCT ON (session_id) session_id, viewed_products FROM sessions),
v AS (SELECT session_id, unnest(viewed_products) AS p FROM s)
SELECT a.p AS product_1, b.p AS product_2, COUNT(*) AS est_viewed_together
FROM v a JOIN v b ON a.session_id = b.session_id AND a.p < b.p
GROUP BY 1, 2 HAVING COUNT(*) >= 100
"""

SAMPLED_CO_VIEW_SQL = """
WITH s AS (SELECT DISTINCT ON (session_id) session_id, viewed_products FROM sessions),
r AS (SELECT *, row_number() OVER (ORDER BY session_id) AS rn, COUNT(*) OVER () AS n FROM s),
k AS (SELECT * FROM r WHERE rn <= greatest(1, n * 5 // 100)),
v AS (SELECT session_id, unnest(viewed_products) AS p FROM k)
SELECT a.p AS product_1, b.p AS product_2, COUNT(*) AS times_viewed_together
FROM v a JOIN v b ON a.session_id = b.session_id AND a.p < b.p
GROUP BY 1, 2
"""
