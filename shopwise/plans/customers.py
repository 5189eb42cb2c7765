"""Customer report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwise.operators import clickstream, customers as ops, segments, spending
from shopwise.plans.quality import merge_session_versions
from shopwise.session import new_output_dir
from shopwise.sources.tables import read_table


def purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.purchase_frequency(read_table(spark, data_dir, "purchases"))


def frequency_segments(spark: SparkSession, data_dir: str, bounds=ops.DEFAULT_BOUNDS) -> DataFrame:
    return ops.frequency_segments(read_table(spark, data_dir, "purchases"), bounds)


def segment_report(spark: SparkSession, data_dir: str, bounds=ops.DEFAULT_BOUNDS) -> DataFrame:
    return ops.segment_report(read_table(spark, data_dir, "purchases"), bounds)


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cohort_sizes(read_table(spark, data_dir, "users"))


def cohort_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cohort_spending(read_table(spark, data_dir, "purchases"),
                               read_table(spark, data_dir, "users"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cohort_retention(read_table(spark, data_dir, "purchases"),
                                read_table(spark, data_dir, "users"))


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.customer_value(read_table(spark, data_dir, "purchases"))


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.repeat_purchase_gaps(read_table(spark, data_dir, "purchases"))


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return clickstream.user_activity_profile(read_table(spark, data_dir, "users"),
                                             read_table(spark, data_dir, "sessions"),
                                             read_table(spark, data_dir, "purchases"))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return clickstream.daily_active_users(read_table(spark, data_dir, "sessions"))


def fitted_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers of low, medium and high purchase frequency, with bounds fitted to their order counts."""
    return segments.fitted_segments(spark, read_table(spark, data_dir, "purchases"))


def customer_spend_forecast(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """What each buyer will spend in the next ``days``, and the same forecast made ``days`` before the
    latest order next to what was spent since."""
    purchases = read_table(spark, data_dir, "purchases")
    span = spending.order_span(purchases)
    if span is None:
        return spark.createDataFrame([], "user_id string, past_spent decimal(18,2), actual_spent decimal(18,2),"
                                         " backtest_spent double, next_spent double")
    path = new_output_dir(spark, "purchase_histories")
    spending.purchase_histories(purchases, span, days).write.parquet(path)
    return spending.spend_forecast(spark.read.parquet(path), span, days)


# Reference SQL (DuckDB) used by the tests.
DISTINCT_ORDERS_CTE = "o AS (SELECT DISTINCT ON (transaction_id) * FROM purchases)"

PURCHASE_FREQUENCY_SQL = """
SELECT user_id, COUNT(DISTINCT transaction_id) AS transaction_count FROM purchases GROUP BY 1
"""

_SEGMENT = "CASE WHEN n < 45 THEN 'low' WHEN n < 55 THEN 'medium' ELSE 'high' END"

FREQUENCY_SEGMENTS_SQL = f"""
WITH f AS (SELECT user_id, COUNT(DISTINCT transaction_id) AS n FROM purchases GROUP BY 1)
SELECT {_SEGMENT} AS segment, COUNT(*) AS user_count, AVG(CAST(n AS DOUBLE)) AS avg_transactions
FROM f GROUP BY 1
"""

SEGMENT_REPORT_SQL = f"""
WITH s AS ({FREQUENCY_SEGMENTS_SQL})
SELECT CAST(CASE segment WHEN 'low' THEN 1 WHEN 'medium' THEN 2 ELSE 3 END AS INTEGER) AS ordinal,
       segment,
       CASE segment WHEN 'low' THEN '< 45' WHEN 'medium' THEN '45-54' ELSE '>= 55' END AS label,
       user_count, avg_transactions
FROM s
"""

COHORT_SIZES_SQL = """
SELECT strftime(registration_date, '%Y-%m') AS cohort_month, COUNT(DISTINCT user_id) AS count
FROM users GROUP BY 1
"""

_MONTHS = ("CAST((year(timestamp) - year(r)) * 12 + month(timestamp) - month(r) "
           "- CASE WHEN day(timestamp) < day(r) AND NOT (CAST(timestamp AS DATE) = last_day(timestamp) "
           "AND CAST(r AS DATE) = last_day(r)) THEN 1 ELSE 0 END AS INTEGER)")

COHORT_ORDERS_CTE = f"""{DISTINCT_ORDERS_CTE},
u AS (SELECT DISTINCT user_id, registration_date AS r FROM users),
x AS (SELECT o.user_id, strftime(r, '%Y-%m') AS cohort_month, {_MONTHS} AS m,
             CAST(total AS DECIMAL(18,2)) AS t
      FROM o JOIN u ON o.user_id = u.user_id)"""

COHORT_SPENDING_SQL = f"""
WITH {COHORT_ORDERS_CTE}
SELECT cohort_month, m AS months_since_registration,
       CAST(SUM(t) AS DOUBLE) / COUNT(*) AS avg_spending, COUNT(*) AS transaction_count
FROM x GROUP BY 1, 2
"""

COHORT_RETENTION_SQL = f"""
WITH {COHORT_ORDERS_CTE},
a AS (SELECT cohort_month, m, COUNT(DISTINCT user_id) AS active_buyers FROM x GROUP BY 1, 2),
s AS (SELECT strftime(registration_date, '%Y-%m') AS cohort_month,
             COUNT(DISTINCT user_id) AS cohort_size FROM users GROUP BY 1)
SELECT a.cohort_month, a.m AS months_since_registration, active_buyers, cohort_size,
       CAST(active_buyers AS DOUBLE) / cohort_size AS retention
FROM a JOIN s ON a.cohort_month = s.cohort_month
"""

CUSTOMER_VALUE_SQL = f"""
WITH {DISTINCT_ORDERS_CTE},
g AS (SELECT user_id, COUNT(*) AS orders, MIN(timestamp) AS first_order, MAX(timestamp) AS last_order,
             SUM(CAST(total AS DECIMAL(18,2))) AS s, COUNT(DISTINCT session_id) AS sessions_with_orders
      FROM o GROUP BY 1)
SELECT user_id, orders, first_order, last_order, CAST(s AS DECIMAL(18,2)) AS total_spent,
       CAST(CAST((2 * CAST(s * 100 AS BIGINT) + orders) // (2 * orders) AS DECIMAL(20,0)) / 100
            AS DECIMAL(18,2)) AS avg_order_value,
       sessions_with_orders
FROM g
"""

REPEAT_PURCHASE_GAPS_SQL = """
WITH o AS (SELECT DISTINCT transaction_id, user_id, timestamp FROM purchases)
SELECT transaction_id, user_id, lag(transaction_id) OVER w AS previous_transaction_id,
       CAST((epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w)) // 1000000 AS BIGINT) AS gap_seconds
FROM o WINDOW w AS (PARTITION BY user_id ORDER BY timestamp, transaction_id)
"""

USER_ACTIVITY_PROFILE_SQL = f"""
WITH u AS (SELECT DISTINCT user_id FROM users),
s AS (SELECT DISTINCT ON (session_id) session_id, user_id, end_time, conversion_status FROM sessions),
sa AS (SELECT user_id, COUNT(*) AS sessions,
              COUNT(*) FILTER (WHERE conversion_status = 'converted') AS converted_sessions,
              MAX(end_time) AS ls
       FROM s WHERE user_id IS NOT NULL GROUP BY 1),
{DISTINCT_ORDERS_CTE},
oa AS (SELECT user_id, COUNT(*) AS orders, SUM(CAST(total AS DECIMAL(18,2))) AS spent,
              MAX(timestamp) AS lo FROM o GROUP BY 1)
SELECT u.user_id, coalesce(sessions, 0) AS sessions,
       coalesce(converted_sessions, 0) AS converted_sessions, coalesce(orders, 0) AS orders,
       CAST(coalesce(spent, 0) AS DECIMAL(18,2)) AS spent,
       CASE WHEN ls IS NULL THEN lo WHEN lo IS NULL THEN ls ELSE greatest(ls, lo) END AS last_seen
FROM u LEFT JOIN sa ON u.user_id = sa.user_id LEFT JOIN oa ON u.user_id = oa.user_id
"""

DAILY_ACTIVE_USERS_SQL = """
WITH s AS (SELECT DISTINCT ON (session_id) * FROM sessions)
SELECT CAST(start_time AS DATE) AS day, COUNT(*) AS sessions,
       COUNT(DISTINCT user_id) AS active_users,
       COUNT(*) FILTER (WHERE user_id IS NULL) AS guest_sessions,
       COUNT(*) FILTER (WHERE conversion_status = 'converted') AS converted
FROM s GROUP BY 1
"""


def cart_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products left in each shopper's last abandoned cart, for a reminder campaign; re-delivered
    sessions count in their newest version."""
    newest = merge_session_versions(read_table(spark, data_dir, "sessions"), read_table(spark, data_dir, "session_updates"))
    return ops.cart_reminders(newest, read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "products"))


CART_REMINDERS_SQL = """
WITH v AS (SELECT *, NULL::TIMESTAMP AS delivered_at FROM sessions UNION ALL BY NAME SELECT * FROM session_updates),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY delivered_at DESC NULLS LAST) AS rn FROM v) WHERE rn = 1),
c AS (SELECT *, list_filter(map_entries(cart_contents), lambda e: e.value.quantity > 0) AS cart FROM s WHERE user_id IS NOT NULL),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY start_time DESC, session_id DESC) AS last
                     FROM c WHERE len(cart) > 0) WHERE last = 1 AND conversion_status = 'abandoned'),
i AS (SELECT user_id, session_id, start_time, end_time, unnest(cart) AS e FROM l),
o AS (SELECT user_id, timestamp, unnest(items).product_id AS product_id FROM purchases),
h AS (SELECT product_id, unnest(price_history) AS h, generate_subscripts(price_history, 1) AS pos
      FROM (SELECT DISTINCT product_id, price_history FROM products WHERE is_active AND current_stock > 0)),
p AS (SELECT product_id, CAST(h.price AS DECIMAL(18,2)) AS current_price
      FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY h.date DESC, pos DESC) AS rn FROM h) WHERE rn = 1)
SELECT user_id, e.key AS product_id, session_id, end_time AS abandoned_at, e.value.quantity AS quantity,
       CAST(e.value.price AS DECIMAL(18,2)) AS cart_price, current_price,
       CAST(current_price * e.value.quantity AS DECIMAL(18,2)) AS value
FROM i JOIN p ON i.e.key = p.product_id
WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.user_id = i.user_id AND o.product_id = i.e.key AND o.timestamp >= i.start_time)
"""
