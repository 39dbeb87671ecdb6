WITH bought AS (
    SELECT customer_unique_id, order_id, CAST(order_purchase_timestamp AS DATE) AS day
    FROM order_headers JOIN customers USING (customer_id)
    WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL
      AND order_purchase_timestamp <> TIMESTAMP '1970-01-01 00:00:00'
), spent AS (
    SELECT order_id, sum(price) AS price FROM order_items GROUP BY order_id
), persons AS (
    SELECT customer_unique_id, max(day) AS last_day, count(*) AS n_orders, coalesce(sum(price), 0) AS gmv
    FROM bought LEFT JOIN spent USING (order_id)
    GROUP BY customer_unique_id
)
SELECT customer_unique_id,
       CAST(max(last_day) OVER () - last_day AS INTEGER) AS recency_days,
       n_orders,
       CAST(gmv AS DECIMAL(18, 2)) AS gmv,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER () AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER () AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY gmv) - 1) // count(*) OVER () AS INTEGER) AS m_score
FROM persons
