-- Mean gross per order, rounded once, half away from zero, in whole-cent integer arithmetic.
WITH totals AS (
  SELECT order_id, sum(price + freight_value) AS total FROM order_items GROUP BY order_id
), s AS (
  SELECT sum(CAST(total * 100 AS HUGEINT)) AS n, count(total) AS d FROM totals
)
SELECT CASE WHEN d = 0 THEN NULL ELSE
  CAST(CAST(sign(n) * ((2 * abs(n) + d) // (2 * d)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END AS avg_order_value
FROM s
