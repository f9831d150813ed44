WITH enclosed AS (
    SELECT bucket_name, object_key, octet_length(content) AS size, unnest([
        left(object_key, n) FOR n IN range(length(object_key) + 1) IF n = 0 OR object_key[n] = '/'
    ]) AS folder
    FROM stored_objects
)
SELECT bucket_name, folder, (length(folder) - length(replace(folder, '/', '')))::INT AS depth,
       count(*) AS n_objects,
       count(*) FILTER (NOT contains(substr(object_key, length(folder) + 1), '/')) AS n_direct,
       sum(size)::BIGINT AS total_bytes
FROM enclosed GROUP BY bucket_name, folder
