-- Fifteen sellers with the highest delivered GMV.
SELECT s.seller_id, CAST(sum(i.price) AS DECIMAL(18,2)) AS gmv
FROM order_headers o JOIN order_items i ON i.order_id = o.order_id JOIN sellers s ON s.seller_id = i.seller_id
WHERE o.order_status = 'delivered'
GROUP BY 1 ORDER BY gmv DESC NULLS FIRST, seller_id ASC LIMIT 15
