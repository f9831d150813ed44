WITH asked AS (
    SELECT *, unnest(['', 'reports/', 'reports']) AS prefix,
           unnest([false, false, true]) AS is_recursive
    FROM stored_objects
), covered AS (
    SELECT *, if(is_recursive, 0, strpos(substr(object_key, length(prefix) + 1), '/')) AS slash
    FROM asked WHERE starts_with(object_key, prefix)
)
SELECT DISTINCT bucket_name, prefix, is_recursive,
       if(slash > 0, left(object_key, length(prefix) + slash), object_key) AS entry_name,
       slash > 0 AS is_folder, if(slash > 0, NULL, octet_length(content)) AS size_bytes
FROM covered
