-- Order count and unrounded mean order total (each total first rounded to
-- cents) per payment method, trimmed and lower-cased; repeated orders once.
WITH orders AS (
  SELECT DISTINCT transaction_id, payment_method, total FROM purchases
)
SELECT 'payment' AS report,
       lower(regexp_replace(payment_method, '^\\s+|\\s+$', '')) AS group_value,
       COUNT(*) AS orders,
       CAST(SUM(CAST(total AS DECIMAL(18,2))) AS DOUBLE) / COUNT(*) AS amount
FROM orders
GROUP BY lower(regexp_replace(payment_method, '^\\s+|\\s+$', ''))
