-- Per purchase month of delivered orders: mean hours to approval, days to carrier, days in transit.
WITH k AS (
  SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
         CAST(epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp) AS HUGEINT) AS a,
         CAST(epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at) AS HUGEINT) AS c,
         CAST(epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date) AS HUGEINT) AS t
  FROM order_headers WHERE order_status = 'delivered'
), g AS (
  SELECT month, count(*) AS n_orders,
         sum(a) AS na, count(a) * 3600000000 AS da,
         sum(c) AS nc, count(c) * 86400000000 AS dc,
         sum(t) AS nt, count(t) * 86400000000 AS dt
  FROM k GROUP BY month
)
SELECT month, n_orders,
  CASE WHEN da = 0 THEN NULL ELSE CAST(CAST(sign(na) * ((2 * abs(na) * 100 + da) // (2 * da)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_approve_hours,
  CASE WHEN dc = 0 THEN NULL ELSE CAST(CAST(sign(nc) * ((2 * abs(nc) * 100 + dc) // (2 * dc)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_carrier_days,
  CASE WHEN dt = 0 THEN NULL ELSE CAST(CAST(sign(nt) * ((2 * abs(nt) * 100 + dt) // (2 * dt)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_transit_days
FROM g ORDER BY month ASC NULLS LAST
