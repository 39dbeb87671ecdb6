-- First ten orders by id.
SELECT * FROM order_headers ORDER BY order_id LIMIT 10
