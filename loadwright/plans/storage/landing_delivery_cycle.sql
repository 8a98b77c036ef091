SELECT if(bucket_name = 'stage', 'landing/feed/', 'landing/archive/feed/') || object_key AS path,
       octet_length(body) AS size_bytes, sha256(body) AS sha256
FROM stored_objects
WHERE bucket_name IN ('remote', 'reports', 'stage') AND body IS NOT NULL
  AND NOT list_has_any(string_split(object_key, '/'), ['', '.', '..'])
QUALIFY row_number() OVER (PARTITION BY path ORDER BY bucket_name = 'reports' DESC) = 1
