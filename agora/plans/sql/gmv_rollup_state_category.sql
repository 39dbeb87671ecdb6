-- Delivered GMV by customer state and label with state subtotals and a grand total.
WITH labeled AS (
  SELECT p.product_id, coalesce(t.product_category_name_english, p.product_category_name) AS label
  FROM products p LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
), l AS (
  SELECT c.customer_state AS state, lp.label AS category, i.price
  FROM order_items i JOIN order_headers o ON o.order_id = i.order_id
  JOIN customers c ON c.customer_id = o.customer_id JOIN labeled lp ON lp.product_id = i.product_id
  WHERE o.order_status = 'delivered'
)
SELECT CAST(2 - grouping(state) - grouping(category) AS INTEGER) AS level, state, category,
       count(*) AS n_items, CAST(sum(price) AS DECIMAL(18,2)) AS gmv
FROM l GROUP BY ROLLUP (state, category)
