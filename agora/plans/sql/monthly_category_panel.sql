-- Top 8 labels of the whole period plus Other, zero-filled in every month with data.
WITH labeled AS (
  SELECT p.product_id, coalesce(t.product_category_name_english, p.product_category_name) AS label
  FROM products p LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
), c7 AS (
  SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, l.label AS category, sum(i.price) AS gmv
  FROM order_headers o JOIN order_items i ON i.order_id = o.order_id JOIN labeled l ON l.product_id = i.product_id
  WHERE o.order_status = 'delivered' GROUP BY 1, 2
), top AS (
  SELECT category, row_number() OVER (ORDER BY sum(gmv) DESC NULLS LAST, category) AS rk
  FROM c7 WHERE category IS NOT NULL GROUP BY category ORDER BY sum(gmv) DESC NULLS LAST, category LIMIT 8
), labels AS (
  SELECT category, rk FROM top WHERE category <> 'Other' UNION ALL SELECT 'Other', 9
), folded AS (
  SELECT c7.month, CASE WHEN top.category IS NOT NULL THEN c7.category ELSE 'Other' END AS category, sum(c7.gmv) AS gmv
  FROM c7 LEFT JOIN top ON top.category = c7.category WHERE c7.month IS NOT NULL GROUP BY 1, 2
), months AS (SELECT DISTINCT month FROM folded)
SELECT lb.category, m.month, CAST(coalesce(f.gmv, 0) AS DECIMAL(18,2)) AS gmv, strftime(m.month, '%Y-%m') AS month_str
FROM months m CROSS JOIN labels lb LEFT JOIN folded f ON f.month = m.month AND f.category = lb.category
ORDER BY m.month, lb.rk
