-- One count per key rule: rows breaking each primary and foreign key.
WITH pk AS (
  SELECT 'pk:order_headers' AS rule, 'order_headers' AS table_name,
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM order_headers GROUP BY order_id HAVING count(*) > 1 OR order_id IS NULL)) AS n_bad_rows
  UNION ALL SELECT 'pk:order_items', 'order_items',
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM order_items GROUP BY order_id, order_item_id HAVING count(*) > 1 OR order_id IS NULL OR order_item_id IS NULL))
  UNION ALL SELECT 'pk:order_payments', 'order_payments',
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM order_payments GROUP BY order_id, payment_sequential HAVING count(*) > 1 OR order_id IS NULL OR payment_sequential IS NULL))
  UNION ALL SELECT 'pk:customers', 'customers',
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM customers GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL))
  UNION ALL SELECT 'pk:sellers', 'sellers',
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM sellers GROUP BY seller_id HAVING count(*) > 1 OR seller_id IS NULL))
  UNION ALL SELECT 'pk:products', 'products',
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM products GROUP BY product_id HAVING count(*) > 1 OR product_id IS NULL))
  UNION ALL SELECT 'pk:category_translation', 'category_translation',
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM category_translation GROUP BY product_category_name HAVING count(*) > 1 OR product_category_name IS NULL))
), fk AS (
  SELECT 'fk:order_headers.customer_id' AS rule, 'order_headers' AS table_name,
         (SELECT count(*) FROM order_headers WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS n_bad_rows
  UNION ALL SELECT 'fk:order_items.order_id', 'order_items',
         (SELECT count(*) FROM order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL))
  UNION ALL SELECT 'fk:order_items.product_id', 'order_items',
         (SELECT count(*) FROM order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))
  UNION ALL SELECT 'fk:order_items.seller_id', 'order_items',
         (SELECT count(*) FROM order_items WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL))
  UNION ALL SELECT 'fk:order_payments.order_id', 'order_payments',
         (SELECT count(*) FROM order_payments WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL))
)
SELECT rule, table_name, CAST(n_bad_rows AS BIGINT) AS n_bad_rows FROM pk
UNION ALL
SELECT rule, table_name, CAST(n_bad_rows AS BIGINT) FROM fk
