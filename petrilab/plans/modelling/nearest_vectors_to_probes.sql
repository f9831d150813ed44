WITH elements AS (
    SELECT vec_id, label, unnest(range(64)) AS i, unnest(embedding)::DOUBLE AS x
    FROM embeddings
    WHERE len(embedding) = 64 AND len([e FOR e IN embedding IF isfinite(e)]) = 64
      AND len([e FOR e IN embedding IF e <> 0]) > 0
), probes AS (
    SELECT label AS probe_label, i, avg(x) AS p FROM elements WHERE label IS NOT NULL GROUP BY ALL
), cosines AS (
    SELECT probe_label, vec_id, sum(x * p) / sqrt(sum(x * x) * sum(p * p)) AS similarity
    FROM elements JOIN probes USING (i) GROUP BY probe_label, vec_id HAVING sum(p * p) > 0
)
SELECT probe_label,
       (row_number() OVER (
           PARTITION BY probe_label ORDER BY round(similarity, 12) DESC, vec_id
       ))::INT AS place,
       vec_id, similarity
FROM cosines
QUALIFY place <= 10
