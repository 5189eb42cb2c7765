"""Catalogue and stock jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwise.operators import catalog as ops
from shopwise.operators import elasticity
from shopwise.sources.tables import read_table


def current_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.current_price(read_table(spark, data_dir, "products"))


def available_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.available_products(read_table(spark, data_dir, "products"),
                                  read_table(spark, data_dir, "categories"))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.price_changes(read_table(spark, data_dir, "products"))


def remaining_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.remaining_stock(read_table(spark, data_dir, "products"))


def stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.stock_ledger(read_table(spark, data_dir, "purchases"),
                            read_table(spark, data_dir, "products"))


def stockout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.stockout_report(stock_ledger(spark, data_dir))


# Reference SQL (DuckDB) used by the tests.
_HISTORY_CTE = """p AS (SELECT DISTINCT product_id, base_price, price_history FROM products),
e AS (SELECT product_id, unnest(price_history) AS h, generate_subscripts(price_history, 1) AS pos FROM p),
r AS (SELECT product_id, h.price AS price, h.date AS date,
             row_number() OVER (PARTITION BY product_id ORDER BY h.date, pos) AS rn,
             row_number() OVER (PARTITION BY product_id ORDER BY h.date DESC, pos DESC) AS rd,
             COUNT(*) OVER (PARTITION BY product_id) AS n FROM e)"""

CURRENT_PRICE_SQL = f"""
WITH {_HISTORY_CTE}
SELECT p.product_id, CAST(MAX(CASE WHEN rd = 1 THEN price END) AS DECIMAL(18,2)) AS current_price,
       MAX(CASE WHEN rn = 1 THEN date END) AS created,
       CAST(greatest(coalesce(MAX(n), 0) - 1, 0) AS INTEGER) AS changes,
       CAST(MAX(CASE WHEN rd = 1 THEN price END) AS DECIMAL(18,2))
         = CAST(MAX(p.base_price) AS DECIMAL(18,2)) AS matches_base
FROM p LEFT JOIN r ON p.product_id = r.product_id
GROUP BY p.product_id
"""

PRICE_CHANGES_SQL = f"""
WITH {_HISTORY_CTE},
q AS (SELECT product_id, CAST(rn AS INTEGER) AS seq, date AS changed_at,
             CAST(price AS DECIMAL(18,2)) AS price FROM r)
SELECT product_id, seq, changed_at, price, lag(price) OVER w AS previous_price,
       (CAST(price AS DOUBLE) - CAST(lag(price) OVER w AS DOUBLE)) * 100
         / CAST(lag(price) OVER w AS DOUBLE) AS change_pct
FROM q WINDOW w AS (PARTITION BY product_id ORDER BY seq)
"""

AVAILABLE_PRODUCTS_SQL = """
SELECT DISTINCT p.product_id, p.name, p.current_stock, p.category_id, c.name AS category_name
FROM products p LEFT JOIN (SELECT DISTINCT category_id, name FROM categories) c
  ON p.category_id = c.category_id
WHERE p.is_active AND p.current_stock > 0
"""

REMAINING_STOCK_SQL = """
WITH p AS (SELECT DISTINCT product_id, current_stock FROM products)
SELECT CAST(SUM(current_stock) AS BIGINT) AS total_units, COUNT(*) AS products,
       COUNT(*) FILTER (WHERE current_stock = 0) AS out_of_stock
FROM p
"""

STOCK_LEDGER_SQL = """
WITH o AS (SELECT DISTINCT ON (transaction_id) * FROM purchases),
l AS (SELECT transaction_id, timestamp AS order_time, unnest(items) AS it,
             generate_subscripts(items, 1) AS line_no FROM o),
p AS (SELECT DISTINCT product_id, current_stock FROM products),
x AS (SELECT l.it.product_id AS product_id, transaction_id, CAST(line_no AS INTEGER) AS line_no,
             order_time, l.it.quantity AS quantity,
             CAST(SUM(l.it.quantity) OVER (PARTITION BY l.it.product_id
                  ORDER BY order_time, transaction_id, line_no
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS units_so_far,
             p.current_stock AS opening_stock
      FROM l JOIN p ON l.it.product_id = p.product_id)
SELECT *, units_so_far > opening_stock AS short FROM x
"""

STOCKOUT_REPORT_SQL = f"""
WITH led AS ({STOCK_LEDGER_SQL})
SELECT product_id, MIN(opening_stock) AS opening_stock, CAST(SUM(quantity) AS BIGINT) AS units_sold,
       MIN(CASE WHEN short THEN order_time END) AS first_short_at,
       COUNT(*) FILTER (WHERE short) AS short_lines
FROM led GROUP BY 1 HAVING COUNT(*) FILTER (WHERE short) > 0
"""


def price_change_effect(spark: SparkSession, data_dir: str, days: int = 14) -> DataFrame:
    return ops.price_change_effect(read_table(spark, data_dir, "products"),
                                   read_table(spark, data_dir, "purchases"), days)


PRICE_CHANGE_EFFECT_SQL = f"""
WITH pc AS ({PRICE_CHANGES_SQL}),
c AS (SELECT *, CAST(changed_at AS DATE) AS change_day FROM pc WHERE seq > 1),
o AS (SELECT DISTINCT ON (transaction_id) * FROM purchases),
l AS (SELECT CAST(timestamp AS DATE) AS day, unnest(items) AS it FROM o),
d AS (SELECT it.product_id AS product_id, day, SUM(it.quantity) AS units, COUNT(*) AS lines FROM l GROUP BY 1, 2)
SELECT c.product_id, c.seq, c.changed_at, c.previous_price, c.price, c.change_pct,
       CAST(coalesce(SUM(units) FILTER (WHERE day - change_day BETWEEN -14 AND -1), 0) AS BIGINT) AS units_before,
       CAST(coalesce(SUM(units) FILTER (WHERE day - change_day BETWEEN 0 AND 13), 0) AS BIGINT) AS units_after,
       CAST(coalesce(SUM(lines) FILTER (WHERE day - change_day BETWEEN -14 AND -1), 0) AS BIGINT) AS lines_before,
       CAST(coalesce(SUM(lines) FILTER (WHERE day - change_day BETWEEN 0 AND 13), 0) AS BIGINT) AS lines_after
FROM c LEFT JOIN d ON c.product_id = d.product_id
GROUP BY 1, 2, 3, 4, 5, 6
"""


def price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.price_audit(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "products"))


PRICE_AUDIT_SQL = """
WITH p AS (SELECT DISTINCT product_id, price_history FROM products),
e AS (SELECT product_id, unnest(price_history) AS h, generate_subscripts(price_history, 1) AS pos FROM p),
o AS (SELECT DISTINCT ON (transaction_id) * FROM purchases),
l AS (SELECT transaction_id, timestamp AS order_time, unnest(items) AS i, generate_subscripts(items, 1) AS line_no FROM o),
r AS (SELECT l.*, h.price AS listed, row_number() OVER (PARTITION BY transaction_id, line_no ORDER BY h.date DESC, pos DESC) AS rn
      FROM l JOIN e ON l.i.product_id = e.product_id AND h.date <= order_time AND h.price IS NOT NULL),
q AS (SELECT transaction_id, CAST(line_no AS INTEGER) AS line_no, order_time, i.product_id AS product_id, i.quantity AS quantity,
             CAST(i.unit_price AS DECIMAL(18,2)) AS unit_price, CAST(listed AS DECIMAL(18,2)) AS listed_price FROM r WHERE rn = 1)
SELECT *, CAST((unit_price - listed_price) * quantity AS DECIMAL(18,2)) AS difference FROM q WHERE unit_price != listed_price
"""


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each product's daily units follow its price."""
    return elasticity.price_elasticity(read_table(spark, data_dir, "products"), read_table(spark, data_dir, "purchases"))
