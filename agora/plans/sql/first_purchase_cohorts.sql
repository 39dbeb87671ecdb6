-- Buyers, orders and delivered GMV per first-purchase month cohort and months since it.
WITH po AS (
  SELECT c.customer_unique_id AS person, o.order_id, o.order_status,
         CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month
  FROM order_headers o JOIN customers c ON c.customer_id = o.customer_id
  WHERE CAST(o.order_purchase_timestamp AS DATE) <> DATE '1970-01-01' AND c.customer_unique_id IS NOT NULL
), price AS (
  SELECT order_id, sum(price) AS price FROM order_items GROUP BY 1
), pm AS (
  SELECT po.person, po.month, count(*) AS n_orders,
         sum(CASE WHEN po.order_status = 'delivered' THEN price.price END) AS gmv
  FROM po LEFT JOIN price USING (order_id) GROUP BY 1, 2
), f AS (
  SELECT person, min(month) AS cohort_month FROM pm GROUP BY 1
), cells AS (
  SELECT f.cohort_month, pm.month, count(*) AS n_buyers, sum(pm.n_orders) AS n_orders,
         CAST(coalesce(sum(pm.gmv), 0) AS DECIMAL(18,2)) AS gmv
  FROM pm JOIN f USING (person) GROUP BY 1, 2
), sized AS (
  SELECT c.*, s.n_buyers AS cohort_size
  FROM cells c JOIN cells s ON s.cohort_month = c.cohort_month AND s.month = s.cohort_month
)
SELECT cohort_month,
       CAST((year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month) AS INTEGER) AS months_since,
       cohort_size, n_buyers, CAST(n_orders AS BIGINT) AS n_orders, gmv,
       CAST(CAST((2 * n_buyers * 10000 + cohort_size) // (2 * cohort_size) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS pct_active
FROM sized ORDER BY cohort_month, months_since
