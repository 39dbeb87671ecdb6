WITH scored AS (
    SELECT DISTINCT * FROM order_reviews WHERE review_score IS NOT NULL
), judged AS (
    SELECT CAST(order_delivered_customer_date AS DATE) - CAST(order_estimated_delivery_date AS DATE) AS days_late,
           review_score
    FROM scored JOIN order_headers USING (order_id)
    WHERE order_status = 'delivered'
)
SELECT CAST(days_late AS INTEGER) AS days_late,
       count(*) AS n_reviews,
       CAST(floor(sum(review_score) * 100.0 / count(*) + 0.5) / 100 AS DECIMAL(12, 2)) AS avg_score,
       CAST(floor(count(*) FILTER (review_score <= 2) * 10000.0 / count(*) + 0.5) / 100 AS DECIMAL(5, 2)) AS pct_bad
FROM judged
WHERE days_late IS NOT NULL
GROUP BY ALL
ORDER BY days_late
