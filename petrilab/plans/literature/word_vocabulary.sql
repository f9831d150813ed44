WITH tokens AS (
    SELECT article_id, unnest(regexp_extract_all(lower(body), '[\p{L}\p{N}]+')) AS word
    FROM articles
)
SELECT word, row_number() OVER (ORDER BY count(*) DESC, word) - 1 AS word_index,
       count(*) AS occurrences, count(DISTINCT article_id) AS n_articles
FROM tokens GROUP BY word HAVING count(*) >= 5
