-- Delivery days of delivered lines (known customer) in 20 equal-width bins, exact on microseconds.
WITH v AS (
  SELECT CAST(epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp) AS HUGEINT) AS us
  FROM order_headers o JOIN order_items i ON i.order_id = o.order_id JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL
), mm AS (
  SELECT CASE WHEN min(us) = max(us) THEN 2 * min(us) - 86400000000 ELSE 2 * min(us) END AS lo2,
         CASE WHEN min(us) = max(us) THEN 2 * max(us) + 86400000000 ELSE 2 * max(us) END AS hi2
  FROM v
), b AS (
  SELECT least((2 * us - lo2) * 20 // (hi2 - lo2), 19) AS bin, count(*) AS cnt FROM v, mm GROUP BY 1
), bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(20))
SELECT bins.bin,
       CAST(lo2 AS DOUBLE) / 172800000000.0 + bins.bin * ((CAST(hi2 AS DOUBLE) - CAST(lo2 AS DOUBLE)) / 172800000000.0 / 20) AS lower,
       CASE WHEN bins.bin = 19 THEN CAST(hi2 AS DOUBLE) / 172800000000.0
            ELSE CAST(lo2 AS DOUBLE) / 172800000000.0 + (bins.bin + 1) * ((CAST(hi2 AS DOUBLE) - CAST(lo2 AS DOUBLE)) / 172800000000.0 / 20) END AS upper,
       coalesce(b.cnt, 0) AS cnt
FROM bins CROSS JOIN mm LEFT JOIN b ON b.bin = bins.bin
WHERE mm.lo2 IS NOT NULL
ORDER BY bins.bin
