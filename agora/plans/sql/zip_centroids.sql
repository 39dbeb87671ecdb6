-- Mean position of the distinct geolocation rows of each zip prefix.
WITH d AS (
  SELECT DISTINCT * FROM geolocation
  WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
)
SELECT geolocation_zip_code_prefix AS zip_prefix, count(*) AS n_points,
       avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
FROM d GROUP BY 1
