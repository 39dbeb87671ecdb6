-- Per seller, the share of lines handed to the carrier after the shipping limit.
WITH g AS (
  SELECT i.seller_id, count(*) AS n_lines,
         count(*) FILTER (WHERE o.order_delivered_carrier_date > i.shipping_limit_date) AS n_late
  FROM order_items i JOIN order_headers o ON o.order_id = i.order_id
  WHERE i.seller_id IS NOT NULL AND i.shipping_limit_date IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL
  GROUP BY 1
)
SELECT seller_id, n_lines, n_late,
       CAST(CAST((2 * n_late * 10000 + n_lines) // (2 * n_lines) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS pct_late
FROM g ORDER BY n_late DESC, seller_id
