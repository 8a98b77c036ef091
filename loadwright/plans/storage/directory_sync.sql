WITH covered AS (
  SELECT * FROM stored_objects
  WHERE (object_key LIKE '%.csv' OR object_key LIKE '%.txt') AND object_key NOT LIKE '%/drafts/%'
)
SELECT object_key,
       CASE WHEN t.bucket_name IS NULL THEN 'copy_new'
            WHEN s.bucket_name IS NULL THEN 'delete'
            WHEN s.size_bytes = t.size_bytes AND s.modified_at <= t.modified_at THEN 'skip'
            ELSE 'copy_changed' END AS action,
       if(action LIKE 'copy%', s.size_bytes, 0) AS bytes_to_copy
FROM (SELECT * FROM covered WHERE bucket_name = 'reports') AS s
FULL JOIN (SELECT * FROM covered WHERE bucket_name = 'remote') AS t USING (object_key)
