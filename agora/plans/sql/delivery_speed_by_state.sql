-- Mean delivery days and order count per customer state, orders with a delivery time.
WITH k AS (
  SELECT c.customer_state AS state,
         CAST(epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp) AS HUGEINT) AS us
  FROM order_headers o JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.order_delivered_customer_date IS NOT NULL
), g AS (SELECT state, count(*) AS n_orders, sum(us) AS n, count(us) * 86400000000 AS d FROM k GROUP BY state)
SELECT state, n_orders, CASE WHEN d = 0 THEN NULL ELSE CAST(CAST(sign(n) * ((2 * abs(n) * 100 + d) // (2 * d)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_days
FROM g ORDER BY n_orders DESC, state ASC NULLS LAST
