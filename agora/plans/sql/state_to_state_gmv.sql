-- Delivered GMV and line count per (seller state, customer state).
SELECT s.seller_state, c.customer_state, count(*) AS n_items, CAST(sum(i.price) AS DECIMAL(18,2)) AS gmv,
       coalesce(s.seller_state = c.customer_state, false) AS same_state
FROM order_items i
JOIN order_headers o ON o.order_id = i.order_id
JOIN sellers s ON s.seller_id = i.seller_id
JOIN customers c ON c.customer_id = o.customer_id
WHERE o.order_status = 'delivered'
GROUP BY 1, 2
