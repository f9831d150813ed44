SELECT (row_number() OVER (ORDER BY article_id))::INT AS position, article_id, journal, title, body
FROM articles ORDER BY article_id LIMIT 25
