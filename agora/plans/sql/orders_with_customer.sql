-- First ten orders with a known customer, with the customer's location.
SELECT o.order_id, c.customer_city, c.customer_state, o.order_status
FROM order_headers o JOIN customers c ON c.customer_id = o.customer_id
ORDER BY o.order_id LIMIT 10
