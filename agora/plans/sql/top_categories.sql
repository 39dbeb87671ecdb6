-- Ten category labels with the highest gross over all lines.
WITH labeled AS (
  SELECT p.product_id, coalesce(t.product_category_name_english, p.product_category_name) AS label
  FROM products p LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
)
SELECT l.label AS category, CAST(round(sum(i.price + i.freight_value), 2) AS DECIMAL(18,2)) AS revenue
FROM order_items i JOIN labeled l ON l.product_id = i.product_id
GROUP BY 1
ORDER BY revenue DESC NULLS FIRST, category ASC NULLS LAST
LIMIT 10
