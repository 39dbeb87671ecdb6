WITH held AS (
    SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL
), sold AS (
    SELECT product_id, count(*) AS n FROM held GROUP BY product_id
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT product_a, product_b, n_orders,
       CAST(floor(n_orders * 10000.0 / a.n + 0.5) / 100 AS DECIMAL(5, 2)) AS pct_a,
       CAST(floor(n_orders * 10000.0 / b.n + 0.5) / 100 AS DECIMAL(5, 2)) AS pct_b,
       n_orders * (SELECT count(DISTINCT order_id) FROM held) / CAST(a.n * b.n AS DOUBLE) AS lift
FROM pairs JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b
