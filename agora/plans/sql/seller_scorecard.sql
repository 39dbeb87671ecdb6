-- One row per seller on a joined line: orders, lines, revenue, delivered GMV, mean delivery days.
WITH l AS (
  SELECT i.seller_id, i.order_id, i.price + i.freight_value AS gross, i.price, o.order_status,
         CAST(epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp) AS HUGEINT) AS us
  FROM order_items i JOIN order_headers o ON o.order_id = i.order_id
  WHERE i.seller_id IS NOT NULL
), g AS (
  SELECT seller_id, count(DISTINCT order_id) AS n_orders, count(*) AS n_items,
         CAST(sum(gross) AS DECIMAL(18,2)) AS revenue,
         CAST(sum(price) FILTER (WHERE order_status = 'delivered') AS DECIMAL(18,2)) AS gmv,
         sum(us) AS n, count(us) * 86400000000 AS d
  FROM l GROUP BY seller_id
)
SELECT g.seller_id, s.seller_city, s.seller_state, n_orders, n_items, revenue, gmv,
       CASE WHEN d = 0 THEN NULL ELSE CAST(CAST(sign(n) * ((2 * abs(n) * 100 + d) // (2 * d)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_days
FROM g LEFT JOIN sellers s ON s.seller_id = g.seller_id
ORDER BY g.seller_id
