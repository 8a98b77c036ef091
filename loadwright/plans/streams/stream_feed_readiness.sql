WITH files AS (
  SELECT *, string_split(object_key, '/') AS parts,
         starts_with(parts[3], 'policy_updates_') AND ends_with(parts[3], '.csv') AND size_bytes >= 100 AS qualifies
  FROM stored_objects WHERE bucket_name = 'uploads'
)
SELECT parts[2] AS folder, count(*) AS files_seen, count(*) FILTER (qualifies) AS valid_files,
       CAST(coalesce(sum(size_bytes) FILTER (qualifies), 0) AS BIGINT) AS valid_bytes, bool_or(qualifies) AS ready,
       min(modified_at) FILTER (qualifies) AS ready_at
FROM files
WHERE len(parts) = 3 AND parts[1] = 'daily_feeds' AND parts[2] <> '' AND parts[3] <> ''
GROUP BY ALL
