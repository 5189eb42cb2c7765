"""Affinity jobs: bought together, viewed together, and the pair export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwise.operators import affinity as ops
from shopwise.operators import recommend
from shopwise.operators.serving import write_keyed
from shopwise.session import new_output_dir
from shopwise.sources.tables import read_table


def co_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.co_purchase(read_table(spark, data_dir, "purchases"))


def co_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.co_view(read_table(spark, data_dir, "sessions"))


def export_view_vs_buy(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Compute the co-view / co-purchase pair table and export it as CSV with a
    header; returns the export folder."""
    pairs = ops.view_vs_buy(read_table(spark, data_dir, "sessions"),
                            read_table(spark, data_dir, "purchases"))
    path = out_dir or new_output_dir(spark, "view_vs_buy")
    ops.write_pair_csv(pairs, path)
    return path


def view_vs_buy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pair table as exported (read back from its CSV files)."""
    return ops.read_pair_csv(spark, export_view_vs_buy(spark, data_dir))


def export_pair_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the pair table and read it back with the declared schema."""
    return ops.read_pair_csv(spark, export_view_vs_buy(spark, data_dir))


def conversion_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion curve computed from the pair export read back from CSV."""
    return ops.conversion_curve(ops.read_pair_csv(spark, export_view_vs_buy(spark, data_dir)))


def top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_pairs(ops.co_purchase(read_table(spark, data_dir, "purchases")),
                         ops.co_view(read_table(spark, data_dir, "sessions")))


def category_co_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.category_co_purchase(read_table(spark, data_dir, "purchases"),
                                    read_table(spark, data_dir, "products"))


def product_view_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.product_view_conversion(read_table(spark, data_dir, "sessions"),
                                       read_table(spark, data_dir, "purchases"))


def abandoned_cart_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.abandoned_cart_value(read_table(spark, data_dir, "sessions"))


# Reference SQL (DuckDB) used by the tests.  Pairs come from a plain self-join
# of the unnested baskets, independent of the in-array pair generation.
CO_PURCHASE_SQL = """
WITH o AS (SELECT DISTINCT ON (transaction_id) transaction_id, items FROM purchases),
l AS (SELECT transaction_id, unnest(items).product_id AS p, generate_subscripts(items, 1) AS i FROM o)
SELECT a.p AS product_1, b.p AS product_2, COUNT(*) AS times_bought_together
FROM l a JOIN l b ON a.transaction_id = b.transaction_id AND a.p < b.p
GROUP BY 1, 2
"""

CO_VIEW_SQL = """
WITH s AS (SELECT DISTINCT ON (session_id) session_id, viewed_products FROM sessions),
v AS (SELECT session_id, unnest(viewed_products) AS p, generate_subscripts(viewed_products, 1) AS i FROM s)
SELECT a.p AS product_1, b.p AS product_2, COUNT(*) AS times_viewed_together
FROM v a JOIN v b ON a.session_id = b.session_id AND a.p < b.p
GROUP BY 1, 2
"""

VIEW_VS_BUY_SQL = f"""
WITH cv AS ({CO_VIEW_SQL}), cp AS ({CO_PURCHASE_SQL})
SELECT cv.product_1, cv.product_2, cv.times_viewed_together,
       CAST(coalesce(cp.times_bought_together, 0) AS BIGINT) AS times_bought_together
FROM cv LEFT JOIN cp ON cv.product_1 = cp.product_1 AND cv.product_2 = cp.product_2
"""

EXPORT_PAIR_CSV_ROUNDTRIP_SQL = VIEW_VS_BUY_SQL

CONVERSION_CURVE_SQL = f"""
WITH vb AS ({VIEW_VS_BUY_SQL})
SELECT times_viewed_together, COUNT(*) AS pair_count,
       AVG(CAST(times_bought_together AS DOUBLE)) AS avg_bought_together,
       AVG(CASE WHEN times_bought_together > 0 THEN 1.0 ELSE 0.0 END::DOUBLE) * 100 AS pct_ever_bought
FROM vb GROUP BY 1
"""

TOP_PAIRS_SQL = f"""
WITH cp AS ({CO_PURCHASE_SQL}), cv AS ({CO_VIEW_SQL}), vb AS ({VIEW_VS_BUY_SQL}),
a AS (SELECT 'bought' AS list,
             CAST(row_number() OVER (ORDER BY times_bought_together DESC, product_1, product_2) AS INTEGER) AS rank,
             product_1, product_2, CAST(NULL AS BIGINT) AS viewed_count,
             times_bought_together AS bought_count FROM cp),
b AS (SELECT 'viewed' AS list,
             CAST(row_number() OVER (ORDER BY times_viewed_together DESC, product_1, product_2) AS INTEGER) AS rank,
             product_1, product_2, times_viewed_together AS viewed_count,
             CAST(NULL AS BIGINT) AS bought_count FROM cv),
c AS (SELECT 'viewed_vs_bought' AS list,
             CAST(row_number() OVER (ORDER BY times_viewed_together DESC, product_1, product_2) AS INTEGER) AS rank,
             product_1, product_2, times_viewed_together AS viewed_count,
             times_bought_together AS bought_count FROM vb)
SELECT * FROM a WHERE rank <= 10
UNION ALL SELECT * FROM b WHERE rank <= 10
UNION ALL SELECT * FROM c WHERE rank <= 20
"""

CATEGORY_CO_PURCHASE_SQL = """
WITH o AS (SELECT DISTINCT ON (transaction_id) transaction_id, items FROM purchases),
p AS (SELECT DISTINCT product_id, category_id FROM products),
l AS (SELECT transaction_id, unnest(items).product_id AS pid, generate_subscripts(items, 1) AS i FROM o),
lc AS (SELECT transaction_id, i, category_id AS c FROM l JOIN p ON l.pid = p.product_id)
SELECT a.c AS category_1, b.c AS category_2, COUNT(DISTINCT a.transaction_id) AS orders_together,
       COUNT(*) AS line_pairs
FROM lc a JOIN lc b ON a.transaction_id = b.transaction_id AND a.c < b.c
GROUP BY 1, 2
"""

PRODUCT_VIEW_CONVERSION_SQL = """
WITH s AS (SELECT DISTINCT ON (session_id) * FROM sessions),
v AS (SELECT p AS product_id, COUNT(DISTINCT session_id) AS view_sessions
      FROM (SELECT session_id, unnest(viewed_products) AS p FROM s) WHERE p IS NOT NULL GROUP BY 1),
c AS (SELECT p AS product_id, COUNT(DISTINCT session_id) AS cart_sessions
      FROM (SELECT session_id, unnest(map_keys(cart_contents)) AS p FROM s) WHERE p IS NOT NULL GROUP BY 1),
o AS (SELECT DISTINCT ON (transaction_id) transaction_id, items FROM purchases),
b AS (SELECT p AS product_id, COUNT(DISTINCT transaction_id) AS orders
      FROM (SELECT transaction_id, unnest(items).product_id AS p FROM o) WHERE p IS NOT NULL GROUP BY 1),
ids AS (SELECT product_id FROM v UNION SELECT product_id FROM c UNION SELECT product_id FROM b)
SELECT ids.product_id, coalesce(view_sessions, 0) AS view_sessions,
       coalesce(cart_sessions, 0) AS cart_sessions, coalesce(orders, 0) AS orders,
       CASE WHEN coalesce(view_sessions, 0) > 0
            THEN CAST(coalesce(orders, 0) AS DOUBLE) / view_sessions END AS view_to_order
FROM ids LEFT JOIN v ON ids.product_id = v.product_id LEFT JOIN c ON ids.product_id = c.product_id
LEFT JOIN b ON ids.product_id = b.product_id
"""

ABANDONED_CART_VALUE_SQL = """
WITH s AS (SELECT DISTINCT ON (session_id) * FROM sessions WHERE conversion_status = 'abandoned'),
e AS (SELECT session_id, unnest(map_keys(cart_contents)) AS k, unnest(map_values(cart_contents)) AS v FROM s)
SELECT k AS product_id, COUNT(DISTINCT session_id) AS abandoned_sessions,
       CAST(SUM(v.quantity) AS BIGINT) AS units,
       CAST(SUM(v.quantity * CAST(v.price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS value
FROM e GROUP BY 1
"""


def read_pair_csv_export(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Export the pair table to ``out_dir`` and read it back."""
    return ops.read_pair_csv(spark, export_view_vs_buy(spark, data_dir, out_dir))


def product_recommendations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Up to ten products for every buyer, stored sorted by user; returns the stored table."""
    found = recommend.product_recommendations(spark, read_table(spark, data_dir, "purchases"),
                                              read_table(spark, data_dir, "products"))
    path = out_dir or new_output_dir(spark, "product_recommendations")
    write_keyed(found, path, "user_id")
    return spark.read.parquet(path)


PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH cp AS ({CO_PURCHASE_SQL}),
pair AS (SELECT product_1 AS a, product_2 AS b, times_bought_together AS n FROM cp
         UNION ALL SELECT product_2, product_1, times_bought_together FROM cp),
bought AS (SELECT DISTINCT user_id, p FROM (SELECT user_id, unnest(items).product_id AS p FROM purchases)
           WHERE p IS NOT NULL AND user_id IS NOT NULL),
offered AS (SELECT DISTINCT product_id FROM products WHERE is_active AND current_stock > 0),
s AS (SELECT user_id, b AS product_id, CAST(SUM(n) AS BIGINT) AS score
      FROM bought JOIN pair ON p = a WHERE b IN (SELECT product_id FROM offered) GROUP BY 1, 2),
r AS (SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS INTEGER) AS rank,
             product_id, score
      FROM s WHERE NOT EXISTS (SELECT 1 FROM bought x WHERE x.user_id = s.user_id AND x.p = s.product_id))
SELECT * FROM r WHERE rank <= 10
"""
