-- Lowest mean delivery days per line among labels with more than 100 delivered lines.
WITH labeled AS (
  SELECT p.product_id, coalesce(t.product_category_name_english, p.product_category_name) AS label
  FROM products p LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
), l AS (
  SELECT lp.label,
         CAST(epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp) AS HUGEINT) AS us
  FROM order_headers o JOIN order_items i ON i.order_id = o.order_id JOIN labeled lp ON lp.product_id = i.product_id
  WHERE o.order_delivered_customer_date IS NOT NULL
), g AS (SELECT label, count(*) AS n_items, sum(us) AS n, count(us) * 86400000000 AS d FROM l GROUP BY label)
SELECT label AS category,
       CASE WHEN d = 0 THEN NULL ELSE
         CAST(CAST(sign(n) * ((2 * abs(n) * 100 + d) // (2 * d)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_days,
       n_items
FROM g WHERE n_items > 100
ORDER BY avg_days ASC NULLS LAST, category ASC NULLS LAST
LIMIT 10
