-- Orders per status, largest first.
SELECT order_status, count(*) AS cnt FROM order_headers GROUP BY 1
ORDER BY cnt DESC, order_status ASC NULLS LAST
