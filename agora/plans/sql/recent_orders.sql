-- Latest delivered or shipped orders by purchase time, null time first.
SELECT order_id, order_status, order_purchase_timestamp FROM order_headers
WHERE order_status IN ('delivered', 'shipped')
ORDER BY order_purchase_timestamp DESC NULLS FIRST, order_id ASC
LIMIT 10
