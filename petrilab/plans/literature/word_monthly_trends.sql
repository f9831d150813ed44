WITH tokens AS (
    SELECT article_id, unnest(regexp_extract_all(lower(body), '[\p{L}\p{N}]+')) AS word
    FROM articles
), dated AS (
    SELECT article_id, date_trunc('month', published_on)::DATE AS month_start
    FROM articles WHERE published_on IS NOT NULL
), months AS (
    SELECT month_start, count(*) AS n FROM dated GROUP BY ALL
), uses AS (
    SELECT word, month_start, (month_start - INTERVAL 1 MONTH)::DATE AS month_before,
           count(DISTINCT article_id) AS n
    FROM tokens JOIN dated USING (article_id) GROUP BY ALL
)
SELECT u.word, u.month_start, u.n AS n_articles, u.n / m.n AS share,
       coalesce(earlier_use.n, 0) / earlier_month.n AS previous_share,
       (sum(u.n) OVER (PARTITION BY u.word ORDER BY u.month_start))::BIGINT AS total_articles
FROM uses u
JOIN months m ON m.month_start = u.month_start
LEFT JOIN months earlier_month ON earlier_month.month_start = u.month_before
LEFT JOIN uses earlier_use
    ON earlier_use.word = u.word AND earlier_use.month_start = u.month_before
