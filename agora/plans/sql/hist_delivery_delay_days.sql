-- Delivery days of every line of every delivered order of a known customer.
SELECT CAST(epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp) AS DOUBLE) / 86400000000.0 AS delay_days
FROM order_headers o JOIN order_items i ON i.order_id = o.order_id JOIN customers c ON c.customer_id = o.customer_id
WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL
