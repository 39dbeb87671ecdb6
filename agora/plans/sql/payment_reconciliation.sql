-- Orders whose payments differ from their lines' gross by more than one cent.
WITH l AS (SELECT order_id, sum(price + freight_value) AS gross FROM order_items GROUP BY 1),
p AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY 1),
j AS (
  SELECT o.order_id, o.order_status, CAST(coalesce(l.gross, 0) AS DECIMAL(18,2)) AS gross,
         CAST(coalesce(p.paid, 0) AS DECIMAL(18,2)) AS paid
  FROM order_headers o LEFT JOIN l ON l.order_id = o.order_id LEFT JOIN p ON p.order_id = o.order_id
)
SELECT order_id, order_status, gross, paid, CAST(paid - gross AS DECIMAL(18,2)) AS diff
FROM j WHERE abs(paid - gross) > 0.01 ORDER BY order_id
