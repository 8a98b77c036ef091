SELECT bucket_name, regexp_replace(object_key, '[^/]*$', '') AS folder,
       count(*) FILTER (expired) AS expired_files, CAST(sum(size_bytes) FILTER (expired) AS BIGINT) AS expired_bytes,
       count(*) FILTER (NOT expired) AS kept_files, min(modified_at) AS oldest, kept_files = 0 AS drop_folder
FROM (SELECT *, modified_at < TIMESTAMP '2024-04-02' AS expired FROM stored_objects)
GROUP BY bucket_name, folder
HAVING expired_files > 0
