SELECT 'landing/docs/run_dt=20240701-0000/' || string_split(object_key, '/')[-1] AS target_key,
       object_key AS source_key, size_bytes, sha256(body) AS sha256,
       count(*) OVER (PARTITION BY target_key) - 1 AS overwritten
FROM stored_objects
WHERE bucket_name = 'docs' AND NOT ends_with(object_key, '/')
QUALIFY object_key = max(object_key) OVER (PARTITION BY target_key)
