-- Orders waiting for hand-over, on their way and overdue, counted for each day on its own.
WITH o AS (
  SELECT order_status AS status, CAST(order_approved_at AS DATE) AS approved,
         CAST(order_delivered_carrier_date AS DATE) AS handed_over, CAST(order_delivered_customer_date AS DATE) AS arrived,
         CAST(order_estimated_delivery_date AS DATE) AS promised
  FROM order_headers
),
days AS (
  SELECT CAST(unnest(generate_series(min(least(approved, handed_over, arrived)), max(greatest(approved, handed_over, arrived)), INTERVAL 1 DAY)) AS DATE) AS day
  FROM o
),
stages AS (
  SELECT 1 AS stage, approved AS start, coalesce(handed_over, DATE '9999-01-01') AS stop, promised FROM o
  WHERE handed_over IS NOT NULL OR status IN ('approved', 'invoiced', 'processing')
  UNION ALL
  SELECT 2, handed_over, coalesce(arrived, DATE '9999-01-01'), promised FROM o WHERE arrived IS NOT NULL OR status = 'shipped'
)
SELECT day, count(*) FILTER (stage = 1) AS n_to_ship, count(*) FILTER (stage = 2) AS n_in_transit,
       count(*) FILTER (promised < day) AS n_overdue
FROM days LEFT JOIN stages ON start <= day AND day < stop
GROUP BY day ORDER BY day
