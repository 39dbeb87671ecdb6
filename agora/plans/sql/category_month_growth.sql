-- Per label and month: delivered GMV, the previous calendar month's GMV and the change in percent.
WITH labeled AS (
  SELECT p.product_id, coalesce(t.product_category_name_english, p.product_category_name) AS label
  FROM products p LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
), c7 AS (
  SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, l.label AS category,
         CAST(sum(i.price) AS DECIMAL(18,2)) AS gmv
  FROM order_headers o JOIN order_items i ON i.order_id = o.order_id JOIN labeled l ON l.product_id = i.product_id
  WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL GROUP BY 1, 2
), p AS (
  SELECT cur.month, cur.category, cur.gmv, prev.gmv AS prev_gmv
  FROM c7 cur LEFT JOIN c7 prev
    ON prev.category IS NOT DISTINCT FROM cur.category AND prev.month = CAST(cur.month - INTERVAL 1 MONTH AS DATE)
), q AS (
  SELECT *, CAST((gmv - prev_gmv) * 100 AS HUGEINT) * 100 AS n, CAST(prev_gmv * 100 AS HUGEINT) AS d FROM p
)
SELECT month, category, gmv, prev_gmv,
       CASE WHEN d IS NULL OR d = 0 THEN NULL ELSE
         CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) * 100 + abs(d)) // (2 * abs(d))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END AS change_pct
FROM q
