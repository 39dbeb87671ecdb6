-- Line prices in whole cents in 20 equal-width bins from minimum to maximum.
WITH v AS (SELECT CAST(price * 100 AS HUGEINT) AS c FROM order_items WHERE price IS NOT NULL),
mm AS (
  SELECT CASE WHEN min(c) = max(c) THEN 2 * min(c) - 1 ELSE 2 * min(c) END AS lo2,
         CASE WHEN min(c) = max(c) THEN 2 * max(c) + 1 ELSE 2 * max(c) END AS hi2
  FROM v
), b AS (SELECT least((2 * c - lo2) * 20 // (hi2 - lo2), 19) AS bin, count(*) AS cnt FROM v, mm GROUP BY 1),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(20))
SELECT bins.bin,
       CAST(lo2 AS DOUBLE) / 2 + bins.bin * ((CAST(hi2 AS DOUBLE) / 2 - CAST(lo2 AS DOUBLE) / 2) / 20) AS lower,
       CASE WHEN bins.bin = 19 THEN CAST(hi2 AS DOUBLE) / 2
            ELSE CAST(lo2 AS DOUBLE) / 2 + (bins.bin + 1) * ((CAST(hi2 AS DOUBLE) / 2 - CAST(lo2 AS DOUBLE) / 2) / 20) END AS upper,
       coalesce(b.cnt, 0) AS cnt
FROM bins CROSS JOIN mm LEFT JOIN b ON b.bin = bins.bin
WHERE mm.lo2 IS NOT NULL
ORDER BY bins.bin
