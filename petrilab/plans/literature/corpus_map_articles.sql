WITH tokens AS (
    SELECT article_id, unnest(regexp_extract_all(lower(body), '[\p{L}\p{N}]+')) AS word
    FROM articles
), counts AS (
    SELECT article_id, word, count(*) AS n FROM tokens GROUP BY ALL
), profiles AS (
    SELECT article_id, sum(n) AS total, count(*) AS different,
           first(word ORDER BY n DESC, word) AS top_word
    FROM counts GROUP BY article_id
)
SELECT article_id, length(body) AS n_chars,
       if(body IS NULL, NULL, coalesce(total, 0))::BIGINT AS n_words,
       if(body IS NULL, NULL, coalesce(different, 0)) AS n_distinct_words, top_word
FROM articles LEFT JOIN profiles USING (article_id)
