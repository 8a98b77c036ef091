SELECT object_key, if(body IS NULL, 'unreadable', 'archived') AS status,
       CASE WHEN body IS NOT NULL THEN 'archive/2024-07-01/' || object_key END AS archive_key,
       octet_length(body) AS original_bytes, sha256(body) AS sha256
FROM stored_objects
WHERE bucket_name = 'stage' AND (object_key LIKE '%.txt' OR object_key LIKE '%.txt.gz' OR object_key LIKE '%.json')
