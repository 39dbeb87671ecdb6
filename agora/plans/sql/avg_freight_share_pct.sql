-- Mean over lines of freight / gross as a percent. Each share is rounded half up to 16 places
-- (whole-cent integer arithmetic); the mean is rounded once.
WITH c AS (
  SELECT CAST(freight_value * 100 AS HUGEINT) AS f, CAST((price + freight_value) * 100 AS HUGEINT) AS g
  FROM order_items WHERE freight_value IS NOT NULL AND price + freight_value <> 0
), s AS (
  SELECT sign(f) * sign(g) * ((2 * abs(f) * CAST(10000000000000000 AS HUGEINT) + abs(g)) // (2 * abs(g))) AS v FROM c
), a AS (SELECT sum(v) * 100 AS n, count(v) * CAST(10000000000000000 AS HUGEINT) AS d FROM s)
SELECT CASE WHEN d = 0 THEN NULL ELSE
  CAST(CAST(sign(n) * ((2 * abs(n) * 100 + d) // (2 * d)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS avg_freight_share_pct
FROM a
