-- Per purchase month: orders, revenue, GMV and mean delivery days side by side.
WITH lines AS (
  SELECT order_id, sum(price + freight_value) AS gross, sum(price) AS price FROM order_items GROUP BY 1
), o AS (
  SELECT o.order_id, o.order_status, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month,
         CAST(epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp) AS HUGEINT) AS us,
         l.gross, l.price
  FROM order_headers o LEFT JOIN lines l ON l.order_id = o.order_id
), g AS (
  SELECT month, count(*) AS n_orders,
         sum(gross) FILTER (WHERE order_status IN ('delivered', 'shipped', 'invoiced', 'approved')) AS revenue,
         sum(price) FILTER (WHERE order_status = 'delivered') AS gmv,
         sum(us) AS n, count(us) * 86400000000 AS d
  FROM o GROUP BY month
)
SELECT month, n_orders, CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(gmv AS DECIMAL(18,2)) AS gmv,
       CASE WHEN d = 0 THEN NULL ELSE CAST(CAST(sign(n) * ((2 * abs(n) * 100 + d) // (2 * d)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_days
FROM g ORDER BY month ASC NULLS LAST
