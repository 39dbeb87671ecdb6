-- Share of each purchase month's delivered GMV taken by its top 1 % of sellers (rounded up).
WITH s AS (
  SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, i.seller_id,
         coalesce(sum(i.price), 0) AS gmv
  FROM order_items i JOIN order_headers o ON o.order_id = i.order_id
  WHERE o.order_status = 'delivered' AND i.seller_id IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT month, gmv,
         row_number() OVER (PARTITION BY month ORDER BY gmv DESC) AS rk,
         count(*) OVER (PARTITION BY month) AS n
  FROM s
), g AS (
  SELECT month, max(n) AS n_sellers, (max(n) + 99) // 100 AS n_top_sellers,
         CAST(sum(gmv) AS DECIMAL(18,2)) AS gmv,
         CAST(coalesce(sum(gmv) FILTER (WHERE rk <= (n + 99) // 100), 0) AS DECIMAL(18,2)) AS top_gmv
  FROM r GROUP BY 1
)
SELECT month, CAST(n_sellers AS BIGINT) AS n_sellers, CAST(n_top_sellers AS BIGINT) AS n_top_sellers, gmv, top_gmv,
       CASE WHEN gmv = 0 THEN NULL
            ELSE CAST(CAST((2 * CAST(top_gmv * 100 AS HUGEINT) * 10000 + CAST(gmv * 100 AS HUGEINT))
                           // (2 * CAST(gmv * 100 AS HUGEINT)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS pct_top
FROM g ORDER BY month
