-- Ten sellers with the highest gross over all lines, with their city.
SELECT s.seller_id, s.seller_city, CAST(round(sum(i.price + i.freight_value), 2) AS DECIMAL(18,2)) AS revenue
FROM order_items i JOIN sellers s ON s.seller_id = i.seller_id
GROUP BY 1, 2
ORDER BY revenue DESC NULLS FIRST, seller_id ASC
LIMIT 10
