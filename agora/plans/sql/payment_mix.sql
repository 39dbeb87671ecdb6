-- Count and percent of payment rows per type.
WITH c AS (SELECT payment_type, count(*) AS cnt FROM order_payments GROUP BY 1),
     t AS (SELECT sum(cnt) AS total FROM c)
SELECT payment_type, cnt,
       CAST(CAST((2 * cnt * 10000 + total) // (2 * total) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS pct
FROM c, t
ORDER BY pct DESC, payment_type ASC NULLS LAST
