-- Delivered GMV per purchase month.
SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, CAST(sum(i.price) AS DECIMAL(18,2)) AS gmv
FROM order_headers o JOIN order_items i ON i.order_id = o.order_id
WHERE o.order_status = 'delivered'
GROUP BY 1 ORDER BY 1 ASC NULLS LAST
