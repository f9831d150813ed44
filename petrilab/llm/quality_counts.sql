-- The counts of each document, and whether the two base rules reject it.
WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
placed AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
windows AS (
    SELECT row_id, place, word AS word_1,
           lead(word) OVER onward AS word_2, lead(word, 2) OVER onward AS word_3
    FROM placed
    WINDOW onward AS (PARTITION BY row_id ORDER BY place)
),
repeats AS (
    SELECT row_id, place FROM windows WHERE word_3 IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_id, word_1, word_2, word_3) > 1
),
repeated AS (
    SELECT row_id, count(DISTINCT covered) AS n
    FROM (SELECT row_id, unnest([place, place + 1, place + 2]) AS covered FROM repeats)
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeated USING (row_id)
