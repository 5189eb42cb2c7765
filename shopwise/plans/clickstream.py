"""Clickstream jobs over the hit feed and assembled sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwise.operators import clickstream as ops
from shopwise.session import new_output_dir
from shopwise.sources.tables import read_table


def assemble_sessions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Assemble sessions from the hit feed and store one record each, with its ordered ``pages``,
    partitioned by start day.  Returns the stored records without their pages."""
    path = out_dir or new_output_dir(spark, "assembled_sessions")
    (ops.assemble_sessions(read_table(spark, data_dir, "page_hits"))
     .withColumn("start_day", F.to_date("start_time")).hint("rebalance", "start_day")
     .sortWithinPartitions("start_day", "session_id")
     .write.mode("errorifexists").partitionBy("start_day").parquet(path))
    return spark.read.parquet(path).drop("start_day", "pages")


def page_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.page_dwell(read_table(spark, data_dir, "page_hits"))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.page_transitions(read_table(spark, data_dir, "sessions"))


def build_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.build_carts(read_table(spark, data_dir, "page_hits"))


def derive_conversion_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.derive_conversion_status(read_table(spark, data_dir, "sessions"),
                                        read_table(spark, data_dir, "purchases"))


def cart_to_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cart_to_order_lines(read_table(spark, data_dir, "sessions"))


def funnel_by_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.funnel_by_referrer(read_table(spark, data_dir, "sessions"))


def conversion_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.conversion_by_device(read_table(spark, data_dir, "sessions"))


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hourly_traffic(read_table(spark, data_dir, "sessions"))


def category_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.category_page_views(read_table(spark, data_dir, "sessions"),
                                   read_table(spark, data_dir, "categories"))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.session_summary(read_table(spark, data_dir, "sessions"))


# Reference SQL (DuckDB) used by the tests.
DISTINCT_HITS_CTE = "h AS (SELECT DISTINCT ON (hit_id) * FROM page_hits)"
DISTINCT_SESSIONS_CTE = "s AS (SELECT DISTINCT ON (session_id) * FROM sessions)"

ASSEMBLE_SESSIONS_SQL = f"""
WITH {DISTINCT_HITS_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY ts, hit_id) AS rn,
             row_number() OVER (PARTITION BY session_id ORDER BY ts DESC, hit_id DESC) AS rd FROM h)
SELECT session_id, MAX(CASE WHEN rn = 1 THEN user_id END) AS user_id,
       MIN(ts) AS start_time, MAX(ts) AS end_time,
       CAST((epoch_us(MAX(ts)) - epoch_us(MIN(ts))) // 1000000 AS BIGINT) AS duration_seconds,
       COUNT(*) AS page_count,
       COUNT(DISTINCT CASE WHEN page_type = 'product_detail' THEN product_id END) AS product_views,
       MAX(CASE WHEN rn = 1 THEN page_type END) AS entry_page,
       MAX(CASE WHEN rd = 1 THEN page_type END) AS exit_page,
       CAST(coalesce(SUM(cart_quantity), 0) AS BIGINT) AS cart_units
FROM r GROUP BY 1
"""

PAGE_DWELL_SQL = f"""
WITH {DISTINCT_HITS_CTE}
SELECT hit_id, session_id, page_type,
       epoch_us(lead(ts) OVER (PARTITION BY session_id ORDER BY ts, hit_id)) - epoch_us(ts) AS dwell_us
FROM h
"""

PAGE_TRANSITIONS_SQL = f"""
WITH {DISTINCT_SESSIONS_CTE},
p AS (SELECT ['entry'] || list_transform(page_views, lambda x: x.page_type) || ['exit'] AS path FROM s),
e AS (SELECT path[i] AS from_page, path[i + 1] AS to_page
      FROM (SELECT path, unnest(range(1, len(path))) AS i FROM p)),
c AS (SELECT from_page, to_page, COUNT(*) AS transitions FROM e GROUP BY 1, 2)
SELECT from_page, to_page, transitions,
       CAST(transitions AS DOUBLE) / SUM(transitions) OVER (PARTITION BY from_page) AS share
FROM c
"""

BUILD_CARTS_SQL = """
WITH h AS (SELECT DISTINCT ON (hit_id) * FROM page_hits
           WHERE product_id IS NOT NULL AND cart_quantity IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY session_id, product_id ORDER BY ts, hit_id) AS rn FROM h)
SELECT session_id, product_id, CAST(SUM(cart_quantity) AS BIGINT) AS quantity,
       CAST(MAX(CASE WHEN rn = 1 THEN price END) AS DECIMAL(18,2)) AS price, COUNT(*) AS adds
FROM r GROUP BY 1, 2 HAVING SUM(cart_quantity) > 0
"""

DERIVE_CONVERSION_STATUS_SQL = f"""
WITH {DISTINCT_SESSIONS_CTE},
l AS (SELECT DISTINCT session_id FROM purchases WHERE session_id IS NOT NULL),
d AS (SELECT s.session_id, s.conversion_status AS recorded_status,
             CASE WHEN cardinality(cart_contents) > 0
                       AND list_has_any(list_transform(page_views, lambda x: x.page_type), ['checkout', 'confirmation'])
                       AND l.session_id IS NOT NULL THEN 'converted'
                  WHEN cardinality(cart_contents) > 0 THEN 'abandoned'
                  ELSE 'browsed' END AS derived_status
      FROM s LEFT JOIN l ON s.session_id = l.session_id)
SELECT session_id, recorded_status, derived_status,
       coalesce(recorded_status = derived_status, false) AS agrees
FROM d
"""

CART_TO_ORDER_LINES_SQL = """
WITH s AS (SELECT DISTINCT ON (session_id) * FROM sessions WHERE conversion_status = 'converted'),
e AS (SELECT session_id, user_id, end_time, unnest(map_keys(cart_contents)) AS k,
             unnest(map_values(cart_contents)) AS v FROM s)
SELECT session_id, k AS product_id, user_id, v.quantity AS quantity,
       CAST(v.price AS DECIMAL(18,2)) AS unit_price,
       CAST(v.quantity * CAST(v.price AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS subtotal,
       end_time AS line_time
FROM e WHERE v.quantity > 0
"""

FUNNEL_BY_REFERRER_SQL = """
WITH s AS (SELECT DISTINCT ON (session_id) *, list_transform(page_views, lambda x: x.page_type) AS t FROM sessions)
SELECT referrer, COUNT(*) AS sessions,
       COUNT(*) FILTER (WHERE list_contains(t, 'product_detail')) AS viewed,
       COUNT(*) FILTER (WHERE cardinality(cart_contents) > 0) AS carted,
       COUNT(*) FILTER (WHERE list_has_any(t, ['checkout', 'confirmation'])) AS checkout,
       COUNT(*) FILTER (WHERE conversion_status = 'converted') AS converted,
       CAST(COUNT(*) FILTER (WHERE conversion_status = 'converted') AS DOUBLE) / COUNT(*) AS conversion_rate
FROM s GROUP BY 1
"""

CONVERSION_BY_DEVICE_SQL = f"""
WITH {DISTINCT_SESSIONS_CTE}
SELECT device_profile.type AS device_type, device_profile.os AS os, device_profile.browser AS browser,
       COUNT(*) AS sessions, AVG(CAST(duration_seconds AS DOUBLE)) AS avg_duration,
       COUNT(*) FILTER (WHERE conversion_status = 'converted') AS converted,
       CAST(COUNT(*) FILTER (WHERE conversion_status = 'converted') AS DOUBLE) / COUNT(*) AS conversion_rate
FROM s GROUP BY 1, 2, 3
"""

HOURLY_TRAFFIC_SQL = f"""
WITH {DISTINCT_SESSIONS_CTE}
SELECT CAST(isodow(start_time) AS INTEGER) AS weekday, CAST(hour(start_time) AS INTEGER) AS hour,
       COUNT(*) AS sessions, AVG(CAST(duration_seconds AS DOUBLE)) AS avg_duration,
       COUNT(*) FILTER (WHERE conversion_status = 'converted') AS converted
FROM s GROUP BY 1, 2
"""

CATEGORY_PAGE_VIEWS_SQL = f"""
WITH {DISTINCT_SESSIONS_CTE},
p AS (SELECT session_id, unnest(page_views) AS pv FROM s),
q AS (SELECT session_id, pv.page_type AS page_type, pv.category_id AS category_id,
             pv.view_duration AS d FROM p WHERE pv.category_id IS NOT NULL),
c AS (SELECT DISTINCT category_id, name FROM categories)
SELECT q.category_id, MIN(c.name) AS category_name,
       COUNT(*) FILTER (WHERE page_type = 'product_detail') AS detail_views,
       COUNT(*) FILTER (WHERE page_type = 'category_listing') AS listing_views,
       COUNT(DISTINCT session_id) AS sessions, CAST(SUM(d) AS BIGINT) AS view_seconds
FROM q LEFT JOIN c ON q.category_id = c.category_id
GROUP BY 1
"""

SESSION_SUMMARY_SQL = """
SELECT DISTINCT ON (session_id) session_id, user_id, start_time, duration_seconds, conversion_status,
       referrer, device_profile.type AS device_type, device_profile.os AS os,
       device_profile.browser AS browser, geo_data.country AS country,
       CAST(len(viewed_products) AS INTEGER) AS viewed_count,
       CAST(len(page_views) AS INTEGER) AS page_count,
       CAST(coalesce(list_sum(list_transform(map_values(cart_contents), lambda v: coalesce(v.quantity, 0))), 0)
            AS BIGINT) AS cart_units
FROM sessions
"""


def session_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.session_attribution(read_table(spark, data_dir, "sessions"),
                                   read_table(spark, data_dir, "purchases"))


SESSION_ATTRIBUTION_SQL = """
WITH o AS (SELECT DISTINCT ON (transaction_id) * FROM purchases WHERE session_id IS NOT NULL),
s AS (SELECT DISTINCT ON (session_id) session_id, referrer, page_views[1].page_type AS entry_page FROM sessions)
SELECT s.referrer, s.entry_page, COUNT(*) AS orders,
       CAST(SUM(CAST(o.total AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS net,
       COUNT(DISTINCT o.session_id) AS sessions, COUNT(DISTINCT o.user_id) AS buyers
FROM o JOIN s ON o.session_id = s.session_id
GROUP BY 1, 2
"""
