-- Cities of dense rank <= 5 by orders, plus an always-present Other row.
WITH c AS (
  SELECT cu.customer_city, count(*) AS orders
  FROM order_headers o JOIN customers cu ON cu.customer_id = o.customer_id GROUP BY 1
), r AS (SELECT *, dense_rank() OVER (ORDER BY orders DESC) AS rk FROM c)
SELECT customer_city, orders FROM (
  SELECT customer_city, orders, 0 AS o FROM r WHERE rk <= 5
  UNION ALL
  SELECT 'Other', CAST(coalesce(sum(orders), 0) AS BIGINT), 1 FROM r WHERE rk > 5
) x ORDER BY orders DESC, o, customer_city NULLS LAST
