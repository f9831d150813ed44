WITH writes AS (
    SELECT bucket_name, object_key, content, NULL::BIGINT AS request_id, modified_at
    FROM stored_objects
    UNION ALL
    SELECT bucket_name, object_key, content, request_id, requested_at
    FROM object_requests WHERE verb = 'put' AND content IS NOT NULL AND object_key <> ''
)
SELECT bucket_name, object_key, octet_length(content) AS size_bytes, md5(content) AS content_md5,
       request_id, modified_at
FROM writes
QUALIFY row_number() OVER (
    PARTITION BY bucket_name, object_key
    ORDER BY request_id IS NULL, modified_at DESC, request_id DESC
) = 1
