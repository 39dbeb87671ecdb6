-- Pie rows with their percent of the total (1 place, half up) and a label for slices of at least 3 %.
WITH labeled AS (
  SELECT p.product_id, coalesce(t.product_category_name_english, p.product_category_name) AS label
  FROM products p LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
), g AS (
  SELECT l.label AS category, CAST(sum(i.price) AS DECIMAL(18,2)) AS gmv
  FROM order_headers o JOIN order_items i ON i.order_id = o.order_id JOIN labeled l ON l.product_id = i.product_id
  WHERE o.order_status = 'delivered' GROUP BY 1
), r AS (SELECT *, dense_rank() OVER (ORDER BY gmv DESC NULLS FIRST) AS rk FROM g),
pie AS (
  SELECT category, gmv, 0 AS o FROM r WHERE rk <= 10
  UNION ALL
  SELECT 'Other', CAST(coalesce(sum(gmv), 0) AS DECIMAL(18,2)), 1 FROM r WHERE rk > 10
), tot AS (SELECT CAST(sum(gmv) * 100 AS HUGEINT) AS t FROM pie),
s AS (
  SELECT pie.*, tot.t,
         CASE WHEN tot.t = 0 THEN NULL ELSE
           CAST(CAST(sign(gmv) * ((2 * abs(CAST(gmv * 100 AS HUGEINT)) * 1000 + tot.t) // (2 * tot.t)) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(4,1)) END AS pct
  FROM pie, tot
)
SELECT category, gmv, pct,
       CASE WHEN pct IS NOT NULL AND CAST(gmv * 100 AS HUGEINT) * 100 >= 3 * t THEN CAST(pct AS VARCHAR) || '%' ELSE '' END AS pct_label
FROM s ORDER BY gmv DESC NULLS FIRST, o, category NULLS LAST
