SELECT DISTINCT request_id, r.bucket_name, s.object_key AS target_key,
       r.content = s.content AS same_content
FROM object_requests r
JOIN stored_objects s ON s.bucket_name = r.bucket_name
    AND s.object_key = if(verb = 'put', r.object_key, string_split(file_path, '/')[-1])
WHERE verb IN ('put', 'add')
