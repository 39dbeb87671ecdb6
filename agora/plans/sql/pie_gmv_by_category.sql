-- Delivered GMV per label for dense ranks <= 10, plus an always-present Other row.
WITH labeled AS (
  SELECT p.product_id, coalesce(t.product_category_name_english, p.product_category_name) AS label
  FROM products p LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
), g AS (
  SELECT l.label AS category, CAST(sum(i.price) AS DECIMAL(18,2)) AS gmv
  FROM order_headers o JOIN order_items i ON i.order_id = o.order_id JOIN labeled l ON l.product_id = i.product_id
  WHERE o.order_status = 'delivered' GROUP BY 1
), r AS (SELECT *, dense_rank() OVER (ORDER BY gmv DESC NULLS FIRST) AS rk FROM g)
SELECT category, gmv FROM (
  SELECT category, gmv, 0 AS o FROM r WHERE rk <= 10
  UNION ALL
  SELECT 'Other', CAST(coalesce(sum(gmv), 0) AS DECIMAL(18,2)), 1 FROM r WHERE rk > 10
) x ORDER BY gmv DESC NULLS FIRST, o, category NULLS LAST
