-- Count and first and last purchase time per status.
SELECT order_status, count(*) AS cnt, min(order_purchase_timestamp) AS first_ts, max(order_purchase_timestamp) AS last_ts
FROM order_headers GROUP BY 1
ORDER BY cnt DESC, order_status ASC NULLS LAST
