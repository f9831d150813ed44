WITH offers AS (
    SELECT bucket_name, object_key, content, NULL::BIGINT AS request_id,
           NULL::TIMESTAMP AS requested_at
    FROM stored_objects
    UNION ALL
    SELECT bucket_name, string_split(file_path, '/')[-1] AS name, content, request_id, requested_at
    FROM object_requests WHERE verb = 'add' AND content IS NOT NULL AND name <> ''
)
SELECT bucket_name, object_key, octet_length(content) AS size_bytes, md5(content) AS content_md5,
       request_id
FROM offers
QUALIFY row_number() OVER (
    PARTITION BY bucket_name, object_key ORDER BY requested_at NULLS FIRST, request_id
) = 1
