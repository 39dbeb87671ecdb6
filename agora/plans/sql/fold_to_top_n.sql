-- Monthly category GMV with all but the top 8 labels of the whole period folded into Other.
WITH labeled AS (
  SELECT p.product_id, coalesce(t.product_category_name_english, p.product_category_name) AS label
  FROM products p LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
), c7 AS (
  SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, l.label AS category, sum(i.price) AS gmv
  FROM order_headers o JOIN order_items i ON i.order_id = o.order_id JOIN labeled l ON l.product_id = i.product_id
  WHERE o.order_status = 'delivered' GROUP BY 1, 2
), top AS (
  SELECT category FROM c7 WHERE category IS NOT NULL GROUP BY category
  ORDER BY sum(gmv) DESC NULLS LAST, category LIMIT 8
)
SELECT c7.month, CASE WHEN top.category IS NOT NULL THEN c7.category ELSE 'Other' END AS category,
       CAST(coalesce(sum(c7.gmv), 0) AS DECIMAL(18,2)) AS gmv
FROM c7 LEFT JOIN top ON top.category = c7.category
WHERE c7.month IS NOT NULL
GROUP BY 1, 2
