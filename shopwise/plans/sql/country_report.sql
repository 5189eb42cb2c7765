-- Orders and total order value after discount per buyer country (trimmed,
-- upper-cased); orders of unknown users are dropped.  Orders are rolled up per
-- buyer before the join, so one very active buyer is a single joined row.
WITH orders AS (
  SELECT DISTINCT transaction_id, user_id, total FROM purchases
),
buyers AS (
  SELECT user_id, COUNT(*) AS n, SUM(CAST(total AS DECIMAL(18,2))) AS spent
  FROM orders GROUP BY user_id
),
countries AS (
  SELECT DISTINCT user_id, upper(trim(geo_data.country)) AS country FROM users
)
SELECT 'country' AS report,
       c.country AS group_value,
       CAST(SUM(b.n) AS BIGINT) AS orders,
       CAST(CAST(SUM(b.spent) AS DECIMAL(18,2)) AS DOUBLE) AS amount
FROM buyers b JOIN countries c ON b.user_id = c.user_id
GROUP BY c.country
