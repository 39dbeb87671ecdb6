-- Money due per month when payments are split into monthly instalments, larger amounts first.
WITH paid AS (SELECT DISTINCT * FROM order_payments WHERE payment_value IS NOT NULL),
split AS (
  SELECT date_trunc('month', order_purchase_timestamp) AS bought, CAST(payment_value * 100 AS BIGINT) AS cents,
         greatest(coalesce(payment_installments, 1), 1) AS n, unnest(range(greatest(coalesce(payment_installments, 1), 1))) AS later
  FROM paid JOIN order_headers USING (order_id)
)
SELECT CAST(bought + to_months(CAST(later AS INTEGER)) AS DATE) AS month, count(*) AS n_amounts,
       CAST(sum(CAST(ceil((cents - later) / n) AS BIGINT)) / 100 AS DECIMAL(18,2)) AS amount
FROM split GROUP BY 1 ORDER BY 1 NULLS LAST
