WITH tokens AS (
    SELECT article_id, unnest(regexp_extract_all(lower(body), '[\p{L}\p{N}]+')) AS word
    FROM articles
), counts AS (
    SELECT article_id, word, count(*) AS tf, count(*) OVER (PARTITION BY word) AS df
    FROM tokens GROUP BY article_id, word
), weights AS (
    SELECT *, tf * ln(((SELECT count(*) FROM articles) + 1) / (df + 1)) AS weight FROM counts
)
SELECT article_id,
       (row_number() OVER (PARTITION BY article_id ORDER BY round(weight, 9) DESC, word))::INT
           AS place,
       word, weight
FROM weights
QUALIFY place <= 5
