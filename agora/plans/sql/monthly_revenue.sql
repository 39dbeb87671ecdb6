-- Gross (price + freight) per purchase month over the four revenue statuses.
SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month,
       CAST(sum(i.price + i.freight_value) AS DECIMAL(18,2)) AS revenue
FROM order_items i
JOIN order_headers o ON o.order_id = i.order_id
WHERE o.order_status IN ('delivered', 'shipped', 'invoiced', 'approved')
GROUP BY 1
ORDER BY 1 ASC NULLS LAST
