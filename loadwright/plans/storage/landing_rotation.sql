WITH moves AS (
  SELECT object_key, regexp_replace(object_key, '^landing/', 'landing/archive/') AS new_key, size_bytes
  FROM stored_objects
  WHERE bucket_name = 'raw' AND starts_with(object_key, 'landing/') AND NOT starts_with(object_key, 'landing/archive/')
)
SELECT *, new_key IN (SELECT object_key FROM stored_objects WHERE bucket_name = 'raw') AS replaces FROM moves
