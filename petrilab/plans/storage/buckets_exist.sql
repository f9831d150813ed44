SELECT bucket_name, bucket_name IN (SELECT bucket_name FROM stored_objects) AS bucket_exists,
       count(DISTINCT request_id) AS n_requests
FROM object_requests GROUP BY bucket_name
