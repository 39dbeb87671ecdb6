-- Late share of delivered lines per (seller state, customer state) route.
WITH l AS (
  SELECT s.seller_state, c.customer_state,
         o.order_delivered_customer_date > o.order_estimated_delivery_date AS late
  FROM order_items i
  JOIN order_headers o ON o.order_id = i.order_id
  JOIN sellers s ON s.seller_id = i.seller_id
  JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.order_status = 'delivered'
    AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
), g AS (
  SELECT seller_state, customer_state, count(*) AS n_lines, count(*) FILTER (WHERE late) AS n_late
  FROM l GROUP BY 1, 2
)
SELECT seller_state, customer_state, n_lines, n_late,
       CAST(CAST((2 * n_late * 10000 + n_lines) // (2 * n_lines) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS pct_late
FROM g
