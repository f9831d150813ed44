WITH pairs AS (
    SELECT subject, submitted_subject FROM articles
    WHERE subject IS NOT NULL AND submitted_subject IS NOT NULL
), counts AS (
    SELECT label,
           count(*) FILTER (subject = label AND submitted_subject = label) AS tp,
           count(*) FILTER (subject <> label) AS fp,
           count(*) FILTER (submitted_subject <> label) AS fn
    FROM (SELECT subject AS label FROM pairs UNION SELECT submitted_subject FROM pairs)
    JOIN pairs ON label IN (subject, submitted_subject)
    GROUP BY label
)
SELECT *, tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
       2 * tp / (2 * tp + fp + fn) AS f1
FROM counts
