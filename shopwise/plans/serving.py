"""Keyed serving-table jobs: load, encode, decode and look up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwise.operators import serving as ops
from shopwise.operators.ordered import numbered
from shopwise.session import new_output_dir
from shopwise.sources.storage import CommitLog
from shopwise.sources.tables import read_table

DEFAULT_USER = "user_00000007"
DEFAULT_PRODUCT = "prod_0000015"
DEFAULT_PREFIX = "user_00000007#2026-08"


def load_user_sessions(spark: SparkSession, data_dir: str, root: str | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Build the keyed per-user session table and write it sorted by row key; returns the stored
    table.  With a ``root``, the rows are upserted over the newest version stored there, and the
    result becomes the next version."""
    rows = ops.user_sessions(read_table(spark, data_dir, "sessions")).select(*ops.USER_SESSION_COLUMNS)
    if root is None:
        path = out_dir or new_output_dir(spark, "user_sessions")
        ops.write_keyed(rows, path)
        return spark.read.parquet(path)
    log = CommitLog(spark, root)
    versions = log.paths()
    unit = f"version-{len(versions):08d}"
    path = log.new_unit_path(unit)
    ops.write_keyed(ops.upsert_by_key(spark.read.parquet(versions[-1]) if versions else None, rows, ["row_key"]), path)
    log.commit(unit, len(versions), path, None)
    return spark.read.parquet(path)


def load_product_metrics(spark: SparkSession, data_dir: str, current: DataFrame | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Rebuild the daily product sales table in full, upserted by key over
    ``current`` (if any), written sorted by row key; returns the stored version."""
    rows = ops.product_daily_metrics(read_table(spark, data_dir, "purchases"))
    merged = ops.upsert_by_key(current, rows, ["row_key"])
    path = out_dir or new_output_dir(spark, "product_metrics")
    ops.write_keyed(merged, path)
    return spark.read.parquet(path)


def user_session_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the keyed per-user session table as wide-column text cells."""
    return ops.user_session_cells(ops.user_sessions(read_table(spark, data_dir, "sessions")))


def product_metric_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the daily product sales table as wide-column text cells."""
    return ops.product_metric_cells(ops.product_daily_metrics(read_table(spark, data_dir, "purchases")))


def user_sessions_from_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.user_sessions_from_cells(user_session_cells(spark, data_dir))


def user_history(spark: SparkSession, data_dir: str, user_id: str = DEFAULT_USER,
                 table: DataFrame | None = None) -> DataFrame:
    """One user's sessions, numbered oldest first: from the stored keyed ``table``, or else from
    the user's raw sessions alone."""
    if table is None:
        table = ops.user_sessions(read_table(spark, data_dir, "sessions").where(F.col("user_id") == user_id))
    rows = table.where(F.col("user_id") == user_id)
    out = numbered(spark, rows, ["start_time", "row_key"])
    return out.select(F.col("seq").cast("int").alias("seq"), "row_key", "device_type", "os", "duration",
                      "conversion", "page_count")


def _product_rows(spark: SparkSession, data_dir: str, product_id: str, table: DataFrame | None) -> DataFrame:
    """One product's daily rows: from the stored ``table``, or else from the orders that hold it."""
    if table is None:
        purchases = read_table(spark, data_dir, "purchases")
        table = ops.product_daily_metrics(purchases.where(F.exists("items", lambda i: i["product_id"] == product_id)))
    return table.where(F.col("product_id") == product_id)


def product_history(spark: SparkSession, data_dir: str, product_id: str = DEFAULT_PRODUCT,
                    table: DataFrame | None = None) -> DataFrame:
    """One product's daily rows, numbered oldest day first (``table``: the stored product table)."""
    rows = _product_rows(spark, data_dir, product_id, table)
    out = numbered(spark, rows, ["date"])
    return out.select(F.col("seq").cast("int").alias("seq"), "date", "units_sold", "revenue", "order_count")


def product_summary(spark: SparkSession, data_dir: str, product_id: str = DEFAULT_PRODUCT,
                    table: DataFrame | None = None) -> DataFrame:
    """One product's daily rows re-aggregated into one row, zeros when it never
    sold (``table``: the stored product table)."""
    rows = _product_rows(spark, data_dir, product_id, table)
    zero = F.lit(0).cast("long")
    return rows.agg(
        F.lit(product_id).alias("product_id"),
        F.count("*").alias("days_with_sales"),
        F.coalesce(F.sum("units_sold"), zero).cast("long").alias("total_units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)").alias("total_revenue"),
        F.coalesce(F.sum("order_count"), zero).cast("long").alias("total_orders"))


def session_key_scan(spark: SparkSession, data_dir: str, prefix: str = DEFAULT_PREFIX,
                     table: DataFrame | None = None) -> DataFrame:
    """Keyed session rows whose key starts with ``prefix``, numbered in key order: from the stored
    ``table``, or else from the raw sessions that have such a key."""
    if table is None:
        table = ops.user_sessions(read_table(spark, data_dir, "sessions"))
    out = numbered(spark, ops.key_prefix_scan(table, prefix), ["row_key"])
    return out.select(F.col("seq").cast("int").alias("seq"), "row_key", "session_id", "duration", "conversion")


def lookup_stored_history(spark: SparkSession, data_dir: str, sessions: DataFrame | None = None,
                          metrics: DataFrame | None = None) -> DataFrame:
    """Answer a day at the service desk: what the stored keyed tables hold of every buyer and
    product of the orders placed on the latest day.  ``sessions`` and ``metrics`` are tables that
    earlier loads stored; those not given are loaded first."""
    if sessions is None:
        sessions = load_user_sessions(spark, data_dir)
    if metrics is None:
        metrics = load_product_metrics(spark, data_dir)
    return ops.stored_history(ops.latest_day_requests(read_table(spark, data_dir, "purchases")), sessions, metrics)


# Reference SQL (DuckDB) used by the tests.
LOAD_USER_SESSIONS_SQL = """
WITH s AS (SELECT DISTINCT ON (session_id) * FROM sessions WHERE user_id IS NOT NULL),
k AS (SELECT user_id || '#' || strftime(start_time, '%Y-%m-%dT%H:%M:%S')
             || CASE WHEN microsecond(start_time) % 1000000 = 0 THEN ''
                     ELSE '.' || lpad(CAST(microsecond(start_time) % 1000000 AS VARCHAR), 6, '0') END
             AS row_key, * FROM s),
r AS (SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY session_id DESC) AS rn FROM k)
SELECT row_key, user_id, start_time, session_id, duration_seconds AS duration,
       conversion_status AS conversion, referrer, device_profile.type AS device_type,
       device_profile.os AS os, device_profile.browser AS browser,
       CAST(len(viewed_products) AS INTEGER) AS viewed_products,
       CAST(len(page_views) AS INTEGER) AS page_count
FROM r WHERE rn = 1
"""

LOAD_PRODUCT_METRICS_SQL = """
WITH o AS (SELECT DISTINCT ON (transaction_id) * FROM purchases),
l AS (SELECT CAST(timestamp AS DATE) AS date, unnest(items) AS it FROM o),
g AS (SELECT it.product_id AS product_id, date, CAST(SUM(it.quantity) AS BIGINT) AS units_sold,
             CAST(SUM(CAST(it.subtotal AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
             COUNT(*) AS order_count FROM l GROUP BY 1, 2)
SELECT product_id || '#' || strftime(date, '%Y-%m-%d') AS row_key, product_id, date,
       units_sold, revenue, order_count
FROM g
"""

USER_SESSIONS_FROM_CELLS_SQL = LOAD_USER_SESSIONS_SQL

USER_SESSION_CELLS_SQL = "WITH t AS (" + LOAD_USER_SESSIONS_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT row_key, '{fam}' AS family, '{q}' AS qualifier, CAST({c} AS VARCHAR) AS value "
    f"FROM t WHERE {c} IS NOT NULL"
    for fam, q, c, _ in ops.USER_SESSION_CELLS)

PRODUCT_METRIC_CELLS_SQL = "WITH t AS (" + LOAD_PRODUCT_METRICS_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT row_key, '{fam}' AS family, '{q}' AS qualifier, {expr} AS value FROM t"
    for fam, q, expr in [
        ("product_info", "product_id", "product_id"),
        ("product_info", "date", "strftime(date, '%Y-%m-%d')"),
        ("metrics", "units_sold", "CAST(units_sold AS VARCHAR)"),
        ("metrics", "revenue", "CAST(revenue AS VARCHAR)"),
        ("metrics", "order_count", "CAST(order_count AS VARCHAR)"),
    ])

USER_HISTORY_SQL = f"""
WITH t AS ({LOAD_USER_SESSIONS_SQL})
SELECT CAST(row_number() OVER (ORDER BY start_time) AS INTEGER) AS seq, row_key, device_type, os,
       duration, conversion, page_count
FROM t WHERE user_id = '{DEFAULT_USER}'
"""

PRODUCT_HISTORY_SQL = f"""
WITH t AS ({LOAD_PRODUCT_METRICS_SQL})
SELECT CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS seq, date, units_sold, revenue, order_count
FROM t WHERE product_id = '{DEFAULT_PRODUCT}'
"""

PRODUCT_SUMMARY_SQL = f"""
WITH t AS ({LOAD_PRODUCT_METRICS_SQL})
SELECT '{DEFAULT_PRODUCT}' AS product_id, COUNT(*) AS days_with_sales,
       CAST(coalesce(SUM(units_sold), 0) AS BIGINT) AS total_units,
       CAST(coalesce(SUM(revenue), 0) AS DECIMAL(18,2)) AS total_revenue,
       CAST(coalesce(SUM(order_count), 0) AS BIGINT) AS total_orders
FROM t WHERE product_id = '{DEFAULT_PRODUCT}'
"""

SESSION_KEY_SCAN_SQL = f"""
WITH t AS ({LOAD_USER_SESSIONS_SQL})
SELECT CAST(row_number() OVER (ORDER BY row_key) AS INTEGER) AS seq, row_key, session_id, duration, conversion
FROM t WHERE starts_with(row_key, '{DEFAULT_PREFIX}')
"""

LOOKUP_STORED_HISTORY_SQL = f"""
WITH d AS (SELECT * FROM purchases WHERE CAST(timestamp AS DATE) = (SELECT MAX(CAST(timestamp AS DATE)) FROM purchases)),
r AS (SELECT DISTINCT 'user' AS kind, user_id AS id FROM d WHERE user_id IS NOT NULL
      UNION SELECT DISTINCT 'product', i FROM (SELECT unnest(items).product_id AS i FROM d) WHERE i IS NOT NULL),
s AS (SELECT 'user' AS kind, user_id AS id, row_key, duration AS n FROM ({LOAD_USER_SESSIONS_SQL})
      UNION ALL SELECT 'product', product_id, row_key, units_sold FROM ({LOAD_PRODUCT_METRICS_SQL}))
SELECT r.kind, r.id, COUNT(s.row_key) AS rows_found, MIN(s.row_key) AS first_key, MAX(s.row_key) AS last_key,
       CAST(coalesce(SUM(s.n), 0) AS BIGINT) AS total
FROM r LEFT JOIN s ON r.kind = s.kind AND r.id = s.id GROUP BY 1, 2
"""
