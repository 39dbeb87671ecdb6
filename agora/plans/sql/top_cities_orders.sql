-- Ten customer cities (as stored) with the most orders.
SELECT c.customer_city, count(*) AS orders
FROM order_headers o JOIN customers c ON c.customer_id = o.customer_id
GROUP BY 1
ORDER BY orders DESC, customer_city ASC NULLS LAST
LIMIT 10
