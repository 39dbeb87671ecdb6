-- Product categories without an English name, with product and line counts.
WITH p AS (SELECT product_id, product_category_name AS category FROM products WHERE product_category_name IS NOT NULL),
l AS (SELECT product_id, count(*) AS n FROM order_items WHERE product_id IS NOT NULL GROUP BY 1),
c AS (
  SELECT p.category, count(*) AS n_products, CAST(coalesce(sum(l.n), 0) AS BIGINT) AS n_lines
  FROM p LEFT JOIN l ON l.product_id = p.product_id GROUP BY 1
)
SELECT c.category, c.n_products, c.n_lines, t.product_category_name IS NOT NULL AS has_row
FROM c LEFT JOIN category_translation t ON t.product_category_name = c.category
WHERE t.product_category_name_english IS NULL
ORDER BY n_lines DESC, category
