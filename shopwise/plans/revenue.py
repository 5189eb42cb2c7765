"""Revenue report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwise.operators import revenue as ops
from shopwise.session import new_output_dir
from shopwise.sources.tables import read_table, table_path


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.product_revenue(read_table(spark, data_dir, "purchases"))


def top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ops.top_products(read_table(spark, data_dir, "purchases"), k)


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.category_revenue(read_table(spark, data_dir, "purchases"),
                                read_table(spark, data_dir, "products"),
                                read_table(spark, data_dir, "categories"))


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.payment_summary(read_table(spark, data_dir, "purchases"))


def country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.country_revenue(read_table(spark, data_dir, "purchases"),
                               read_table(spark, data_dir, "users"))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_revenue(read_table(spark, data_dir, "purchases"))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.basket_size_distribution(read_table(spark, data_dir, "purchases"))


def discount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.discount_summary(read_table(spark, data_dir, "purchases"))


def sales_by_price_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sales_by_price_level(read_table(spark, data_dir, "purchases"))


def products_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.products_with_category(read_table(spark, data_dir, "products"),
                                      read_table(spark, data_dir, "categories"))


def write_order_lines(lines: DataFrame, path: str) -> None:
    """Store order lines partitioned by order day; within a day, files are
    range-partitioned and sorted by order id so lookups by order skip files."""
    (lines.withColumn("order_day", F.to_date("order_time"))
     .repartitionByRange("order_day", "transaction_id")
     .sortWithinPartitions("order_day", "transaction_id", "line_no")
     .write.mode("errorifexists").partitionBy("order_day").parquet(path))


def order_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flatten orders into stored line rows enriched with category, then read
    the stored table back."""
    lines = ops.enriched_order_lines(read_table(spark, data_dir, "purchases"),
                                     read_table(spark, data_dir, "products"),
                                     read_table(spark, data_dir, "categories"))
    path = out_dir or new_output_dir(spark, "order_lines")
    write_order_lines(lines, path)
    return spark.read.parquet(path).drop("order_day")


# Reference SQL (DuckDB, over views named after the raw tables) used by the
# tests to check the jobs above.
DISTINCT_ORDERS_CTE = "o AS (SELECT DISTINCT ON (transaction_id) * FROM purchases)"
ORDER_LINES_CTE = (DISTINCT_ORDERS_CTE + ", l AS (SELECT transaction_id, user_id, "
                   "timestamp AS order_time, unnest(items) AS it, "
                   "generate_subscripts(items, 1) AS line_no FROM o)")

PRODUCT_REVENUE_SQL = f"""
WITH {ORDER_LINES_CTE}
SELECT it.product_id AS product_id,
       CAST(SUM(CAST(it.subtotal AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_revenue,
       CAST(SUM(it.quantity) AS BIGINT) AS total_units_sold
FROM l GROUP BY 1
"""

TOP_PRODUCTS_SQL = f"""
WITH r AS ({PRODUCT_REVENUE_SQL})
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, product_id) AS INTEGER) AS rank,
       product_id, total_revenue, total_units_sold
FROM r ORDER BY total_revenue DESC, product_id LIMIT 10
"""

CATEGORY_REVENUE_SQL = f"""
WITH {ORDER_LINES_CTE},
p AS (SELECT DISTINCT product_id, category_id FROM products),
c AS (SELECT DISTINCT category_id, name FROM categories)
SELECT c.category_id, c.name AS category_name,
       CAST(SUM(CAST(l.it.subtotal AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_revenue,
       COUNT(*) AS total_orders
FROM l JOIN p ON l.it.product_id = p.product_id JOIN c ON p.category_id = c.category_id
GROUP BY 1, 2
"""

PAYMENT_SUMMARY_SQL = f"""
WITH {DISTINCT_ORDERS_CTE}
SELECT lower(regexp_replace(payment_method, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS payment_method, COUNT(*) AS count,
       CAST(SUM(CAST(total AS DECIMAL(18,2))) AS DOUBLE) / COUNT(*) AS avg_total
FROM o GROUP BY 1
"""

COUNTRY_REVENUE_SQL = f"""
WITH {DISTINCT_ORDERS_CTE},
u AS (SELECT DISTINCT user_id, upper(trim(geo_data.country)) AS country FROM users),
j AS (SELECT u.country, o.user_id, CAST(o.total AS DECIMAL(18,2)) AS t
      FROM o JOIN u ON o.user_id = u.user_id),
g AS (SELECT country, COUNT(DISTINCT user_id) AS user_count, COUNT(*) AS n,
             SUM(t) AS s FROM j GROUP BY 1)
SELECT country, user_count, CAST(n AS BIGINT) AS transaction_count,
       CAST(CAST((2 * CAST(s * 100 AS BIGINT) + n) // (2 * n) AS DECIMAL(20,0)) / 100
            AS DECIMAL(18,2)) AS avg_transaction_value,
       CAST(s AS DECIMAL(18,2)) AS total_revenue
FROM g
"""

DAILY_REVENUE_SQL = f"""
WITH {DISTINCT_ORDERS_CTE}
SELECT CAST(timestamp AS DATE) AS day, COUNT(*) AS orders, COUNT(DISTINCT user_id) AS buyers,
       CAST(SUM(CAST(subtotal AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS gross,
       CAST(SUM(CAST(discount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS discounts,
       CAST(SUM(CAST(total AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS net
FROM o GROUP BY 1
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH {DISTINCT_ORDERS_CTE}
SELECT CAST(coalesce(len(items), 0) AS INTEGER) AS lines, COUNT(*) AS orders,
       CAST(SUM(coalesce(list_sum(list_transform(items, lambda x: coalesce(x.quantity, 0))), 0))
            AS BIGINT) AS units,
       CAST(SUM(CAST(total AS DECIMAL(18,2))) AS DOUBLE) / COUNT(*) AS avg_total
FROM o GROUP BY 1
"""

DISCOUNT_SUMMARY_SQL = f"""
WITH {DISTINCT_ORDERS_CTE}
SELECT CAST(CASE WHEN discount = 0 THEN 0 WHEN subtotal = 0 THEN NULL
                 ELSE round(discount * 100 / subtotal / 5) * 5 END AS INTEGER) AS rate_pct,
       COUNT(*) AS orders,
       CAST(SUM(CAST(subtotal AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS gross,
       CAST(SUM(CAST(discount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS discount,
       CAST(SUM(CAST(total AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS net
FROM o GROUP BY 1
"""

SALES_BY_PRICE_LEVEL_SQL = f"""
WITH {ORDER_LINES_CTE}
SELECT it.product_id AS product_id, CAST(it.unit_price AS DECIMAL(18,2)) AS unit_price,
       COUNT(*) AS lines, CAST(SUM(it.quantity) AS BIGINT) AS units,
       CAST(SUM(CAST(it.subtotal AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
       MIN(order_time) AS first_sold, MAX(order_time) AS last_sold
FROM l GROUP BY 1, 2
"""

PRODUCTS_WITH_CATEGORY_SQL = """
WITH p AS (SELECT DISTINCT product_id, category_id FROM products)
SELECT p.product_id, p.category_id, CAST(COUNT(c.category_id) AS INTEGER) AS matches,
       MIN(c.name) AS category_name, CAST(MIN(len(c.subcategories)) AS INTEGER) AS subcategory_count
FROM p LEFT JOIN categories c ON p.category_id = c.category_id
GROUP BY 1, 2
"""

ORDER_LINES_SQL = f"""
WITH {ORDER_LINES_CTE},
p AS (SELECT DISTINCT product_id, category_id FROM products),
c AS (SELECT DISTINCT category_id, name FROM categories)
SELECT transaction_id, CAST(line_no AS INTEGER) AS line_no, user_id, order_time,
       it.product_id AS product_id, it.quantity AS quantity,
       CAST(it.unit_price AS DECIMAL(18,2)) AS unit_price,
       CAST(it.subtotal AS DECIMAL(18,2)) AS line_subtotal,
       p.category_id AS category_id, c.name AS category_name
FROM l LEFT JOIN p ON l.it.product_id = p.product_id LEFT JOIN c ON p.category_id = c.category_id
"""


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order totals recomputed from the lines at each order's recorded rate,
    next to the recorded total."""
    return ops.order_totals(read_table(spark, data_dir, "purchases"))


ORDER_TOTALS_SQL = f"""
WITH {DISTINCT_ORDERS_CTE},
x AS (SELECT transaction_id,
             CAST(coalesce(list_sum(list_transform(items,
                  lambda i: coalesce(CAST(i.subtotal AS DECIMAL(18,2)), 0))), 0) AS DECIMAL(18,2)) AS subtotal,
             CAST(CASE WHEN discount = 0 THEN 0
                       WHEN subtotal = 0 THEN NULL
                       ELSE round(discount * 100 / subtotal / 5) * 5 END AS DECIMAL(5,2)) AS rate_pct,
             CAST(total AS DECIMAL(18,2)) AS recorded_total
      FROM o),
y AS (SELECT *, CAST(CAST((CAST(subtotal * 100 AS BIGINT) * CAST(rate_pct AS BIGINT) * 2 + 100) // 200
                         AS DECIMAL(20,0)) / 100 AS DECIMAL(18,2)) AS discount FROM x)
SELECT transaction_id, subtotal, rate_pct, discount, recorded_total,
       CAST(subtotal - discount AS DECIMAL(18,2)) AS total,
       CAST(subtotal - discount AS DECIMAL(18,2)) = recorded_total AS agrees
FROM y
"""


def margin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and profit per product subcategory, by the profit margins that the categories list."""
    filed = spark.read.schema("product_id string, subcategory_id string").parquet(
        table_path(data_dir, "product_subcategories"))
    return ops.margin_report(read_table(spark, data_dir, "purchases"), filed, read_table(spark, data_dir, "categories"))


MARGIN_REPORT_SQL = """
WITH o AS (SELECT DISTINCT ON (transaction_id) * FROM purchases),
l AS (SELECT unnest(items) AS i FROM o),
e AS (SELECT category_id, name, unnest(subcategories) AS s, generate_subscripts(subcategories, 1) AS pos FROM categories),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY s.subcategory_id ORDER BY category_id, pos) AS rn FROM e) WHERE rn = 1),
p AS (SELECT DISTINCT product_id, subcategory_id FROM product_subcategories),
j AS (SELECT i.quantity AS q, CAST(i.subtotal AS DECIMAL(18,2)) AS r, c.* FROM l
      LEFT JOIN p ON i.product_id = p.product_id LEFT JOIN c ON p.subcategory_id = c.s.subcategory_id)
SELECT coalesce(s.subcategory_id, 'none') AS subcategory_id, s.name AS subcategory_name, category_id, name AS category_name,
       CAST(SUM(q) AS BIGINT) AS units, CAST(SUM(r) AS DECIMAL(18,2)) AS revenue,
       CAST(round(CAST(SUM(r) AS DECIMAL(18,2)) * CAST(s.profit_margin AS DECIMAL(9,4)), 2) AS DECIMAL(18,2)) AS profit
FROM j GROUP BY s.subcategory_id, s.name, category_id, name, s.profit_margin
"""
