-- Child rows whose non-null foreign key has no parent, per key and orphan value.
SELECT 'order_headers' AS child_table, 'customer_id' AS fk_column, customer_id AS key_value, count(*) AS n_rows
FROM order_headers WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'order_items', 'order_id', order_id, count(*) FROM order_items
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'order_items', 'product_id', product_id, count(*) FROM order_items
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'order_items', 'seller_id', seller_id, count(*) FROM order_items
WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'order_payments', 'order_id', order_id, count(*) FROM order_payments
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL) GROUP BY 3
