-- Every null or repeated primary-key value of the seven keyed tables.
SELECT 'order_headers' AS table_name, coalesce(order_id, 'NULL') AS key_value, count(*) AS n_rows
FROM order_headers GROUP BY order_id HAVING count(*) > 1 OR order_id IS NULL
UNION ALL
SELECT 'order_items', coalesce(order_id, 'NULL') || '/' || coalesce(CAST(order_item_id AS VARCHAR), 'NULL'), count(*)
FROM order_items GROUP BY order_id, order_item_id HAVING count(*) > 1 OR order_id IS NULL OR order_item_id IS NULL
UNION ALL
SELECT 'order_payments', coalesce(order_id, 'NULL') || '/' || coalesce(CAST(payment_sequential AS VARCHAR), 'NULL'), count(*)
FROM order_payments GROUP BY order_id, payment_sequential HAVING count(*) > 1 OR order_id IS NULL OR payment_sequential IS NULL
UNION ALL
SELECT 'customers', coalesce(customer_id, 'NULL'), count(*) FROM customers GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL
UNION ALL
SELECT 'sellers', coalesce(seller_id, 'NULL'), count(*) FROM sellers GROUP BY seller_id HAVING count(*) > 1 OR seller_id IS NULL
UNION ALL
SELECT 'products', coalesce(product_id, 'NULL'), count(*) FROM products GROUP BY product_id HAVING count(*) > 1 OR product_id IS NULL
UNION ALL
SELECT 'category_translation', coalesce(product_category_name, 'NULL'), count(*) FROM category_translation
GROUP BY product_category_name HAVING count(*) > 1 OR product_category_name IS NULL
