SELECT bucket_name, object_key, octet_length(content) AS size_bytes, md5(content) AS content_md5
FROM stored_objects
ANTI JOIN (SELECT * FROM object_requests WHERE verb = 'remove') USING (bucket_name, object_key)
