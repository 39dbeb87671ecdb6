-- Mean freight share of line gross per label, as a percent; shares rounded half up to 16 places.
WITH labeled AS (
  SELECT p.product_id, coalesce(t.product_category_name_english, p.product_category_name) AS label
  FROM products p LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
), c AS (
  SELECT l.label, CAST(i.freight_value * 100 AS HUGEINT) AS f, CAST((i.price + i.freight_value) * 100 AS HUGEINT) AS g
  FROM order_items i JOIN labeled l ON l.product_id = i.product_id
), s AS (
  SELECT label, CASE WHEN g IS NULL OR g = 0 THEN NULL ELSE
           sign(f) * sign(g) * ((2 * abs(f) * CAST(10000000000000000 AS HUGEINT) + abs(g)) // (2 * abs(g))) END AS v
  FROM c
), a AS (SELECT label, count(*) AS n_items, sum(v) * 100 AS n, count(v) * CAST(10000000000000000 AS HUGEINT) AS d FROM s GROUP BY label)
SELECT label AS category, n_items,
       CASE WHEN d = 0 THEN NULL ELSE
         CAST(CAST(sign(n) * ((2 * abs(n) * 100 + d) // (2 * d)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_freight_share_pct
FROM a ORDER BY category ASC NULLS LAST
