-- Haversine seller-to-customer distance over delivered lines, per customer state.
WITH d AS (
  SELECT DISTINCT * FROM geolocation
  WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
), z AS (
  SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng FROM d GROUP BY 1
), l AS (
  SELECT c.customer_state AS state, zs.lat AS s_lat, zs.lng AS s_lng, zc.lat AS c_lat, zc.lng AS c_lng,
         CAST(epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp) AS DOUBLE) / 86400000000.0 AS days
  FROM order_items i JOIN order_headers o ON o.order_id = i.order_id
  JOIN sellers s ON s.seller_id = i.seller_id JOIN customers c ON c.customer_id = o.customer_id
  JOIN z zs ON zs.zip = s.seller_zip_code_prefix JOIN z zc ON zc.zip = c.customer_zip_code_prefix
  WHERE o.order_status = 'delivered'
)
SELECT state, count(*) AS n_items,
       avg(2 * 6371.0 * asin(least(1.0, sqrt(
         pow(sin(radians(c_lat - s_lat) / 2), 2) + cos(radians(s_lat)) * cos(radians(c_lat)) * pow(sin(radians(c_lng - s_lng) / 2), 2))))) AS avg_km,
       avg(days) AS avg_days
FROM l GROUP BY state
