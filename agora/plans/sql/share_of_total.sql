-- Orders per customer state and their percent of all orders with a known customer.
WITH c AS (
  SELECT cu.customer_state, count(*) AS orders
  FROM order_headers o JOIN customers cu ON cu.customer_id = o.customer_id GROUP BY 1
), t AS (SELECT sum(orders) AS total FROM c)
SELECT customer_state, orders,
       CASE WHEN total = 0 THEN NULL ELSE
         CAST(CAST((2 * orders * 10000 + total) // (2 * total) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS pct
FROM c, t
ORDER BY orders DESC, customer_state ASC NULLS LAST
