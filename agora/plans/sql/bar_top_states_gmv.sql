-- Ten customer states with the highest delivered GMV.
SELECT c.customer_state AS state, CAST(sum(i.price) AS DECIMAL(18,2)) AS gmv
FROM order_headers o JOIN order_items i ON i.order_id = o.order_id JOIN customers c ON c.customer_id = o.customer_id
WHERE o.order_status = 'delivered'
GROUP BY 1 ORDER BY gmv DESC NULLS FIRST, state ASC NULLS LAST LIMIT 10
