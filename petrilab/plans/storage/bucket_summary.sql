SELECT bucket_name, count(*) AS n_objects, sum(octet_length(content))::BIGINT AS total_bytes,
       max(octet_length(content)) AS largest_bytes, max(modified_at) AS last_modified
FROM stored_objects GROUP BY bucket_name
