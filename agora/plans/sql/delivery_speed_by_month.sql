-- Mean delivery days per purchase month, exact half-up rounding on whole microseconds.
WITH d AS (
  SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
         CAST(epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp) AS HUGEINT) AS us
  FROM order_headers WHERE order_delivered_customer_date IS NOT NULL
), g AS (SELECT month, sum(us) AS n, count(us) * 86400000000 AS d FROM d GROUP BY month)
SELECT month,
       CASE WHEN d = 0 THEN NULL ELSE
         CAST(CAST(sign(n) * ((2 * abs(n) * 100 + d) // (2 * d)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_days
FROM g
ORDER BY month ASC NULLS LAST
