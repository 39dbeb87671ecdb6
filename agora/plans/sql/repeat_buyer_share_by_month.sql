-- Orders and buyers per purchase month, split by whether the person had bought in an earlier month.
WITH po AS (
  SELECT c.customer_unique_id AS person, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month
  FROM order_headers o JOIN customers c ON c.customer_id = o.customer_id
  WHERE CAST(o.order_purchase_timestamp AS DATE) <> DATE '1970-01-01' AND c.customer_unique_id IS NOT NULL
), pm AS (
  SELECT person, month, count(*) AS n_orders FROM po GROUP BY 1, 2
), f AS (
  SELECT person, min(month) AS first_month FROM pm GROUP BY 1
), g AS (
  SELECT pm.month, count(*) AS n_buyers,
         count(*) FILTER (WHERE pm.month > f.first_month) AS n_returning_buyers,
         sum(pm.n_orders) AS n_orders,
         coalesce(sum(pm.n_orders) FILTER (WHERE pm.month > f.first_month), 0) AS n_repeat_orders
  FROM pm JOIN f USING (person) GROUP BY 1
)
SELECT month, n_buyers, n_returning_buyers, CAST(n_orders AS BIGINT) AS n_orders, CAST(n_repeat_orders AS BIGINT) AS n_repeat_orders,
       CAST(CAST((2 * n_repeat_orders * 10000 + n_orders) // (2 * n_orders) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS pct_repeat_orders
FROM g ORDER BY month
