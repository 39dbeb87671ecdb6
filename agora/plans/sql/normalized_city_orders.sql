-- Orders per folded (city, state): accents, case, white space and a trailing state suffix ignored.
WITH j AS (
  SELECT c.customer_city, c.customer_state FROM order_headers o JOIN customers c ON c.customer_id = o.customer_id
), f AS (
  SELECT trim(regexp_replace(trim(regexp_replace(lower(strip_accents(customer_city)), '\s+', ' ', 'g')), '-\s*[a-z]{2}$', '')) AS city,
         upper(regexp_replace(customer_state, '^\s+|\s+$', '', 'g')) AS state
  FROM j
)
SELECT CASE WHEN city = '' THEN NULL ELSE city END AS city, state, count(*) AS orders
FROM f GROUP BY 1, 2
