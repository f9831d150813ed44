SELECT article_id, coalesce(regexp_extract_all(lower(body), '[\p{L}\p{N}]+'), []) AS words,
       len(words) AS n_words
FROM articles
