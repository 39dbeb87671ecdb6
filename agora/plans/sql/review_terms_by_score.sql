WITH told AS (
    SELECT DISTINCT * FROM order_reviews WHERE review_score IS NOT NULL AND review_comment_message IS NOT NULL
), used AS (
    SELECT review_score,
           unnest(list_distinct(regexp_extract_all(lower(strip_accents(review_comment_message)), '\p{L}+'))) AS word
    FROM told
)
SELECT word,
       count(*) AS n_reviews,
       count(*) FILTER (review_score <= 2) AS n_bad,
       CAST(floor(sum(review_score) * 100.0 / count(*) + 0.5) / 100 AS DECIMAL(12, 2)) AS avg_score
FROM used
GROUP BY word
