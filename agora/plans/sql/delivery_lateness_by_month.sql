-- Share of delivered orders arriving after the promised date, and their mean lateness, per month.
WITH k AS (
  SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
         order_delivered_customer_date > order_estimated_delivery_date AS late,
         CAST(epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date) AS HUGEINT) AS us
  FROM order_headers
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
), g AS (
  SELECT month, count(*) AS n_orders, count(*) FILTER (WHERE late) AS n_late,
         sum(us) FILTER (WHERE late) AS n, count(*) FILTER (WHERE late) * 86400000000 AS d
  FROM k GROUP BY month
)
SELECT month, n_orders, n_late,
       CAST(CAST((2 * n_late * 10000 + n_orders) // (2 * n_orders) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS pct_late,
       CASE WHEN d = 0 THEN NULL ELSE CAST(CAST(sign(n) * ((2 * abs(n) * 100 + d) // (2 * d)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_days_late
FROM g ORDER BY month ASC NULLS LAST
