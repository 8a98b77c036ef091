WITH matches AS (
  SELECT 'summaries' AS watch_name, size_bytes, true AS valid FROM stored_objects
  WHERE bucket_name = 'uploads' AND regexp_full_match(object_key, '(?s)daily_feeds/.*/summary_.*_.*\.csv')
  UNION ALL
  SELECT 'today', size_bytes,
         size_bytes >= 100 AND modified_at >= TIMESTAMP '2024-06-30 18:00:00'
           AND starts_with(hex(body), hex('id,name,value'))
  FROM stored_objects
  WHERE bucket_name = 'uploads' AND regexp_full_match(object_key, '(?s)daily_feeds/.*-.*-.*/policy_updates_.*\.csv')
  UNION ALL
  SELECT 'ledger', size_bytes, size_bytes >= 1 FROM stored_objects
  WHERE bucket_name = 'mainframe' AND regexp_full_match(object_key, '(?s)LEDGER\.DAILY#.*\.dat')
  UNION ALL
  SELECT 'done', size_bytes, true FROM stored_objects WHERE bucket_name = 'stage' AND ends_with(object_key, '.done')
)
SELECT watch_name, count(size_bytes) AS matched, count(*) FILTER (valid) AS valid_files,
       CAST(coalesce(sum(size_bytes) FILTER (valid), 0) AS BIGINT) AS valid_bytes,
       if(watch_name = 'ledger', valid_files = 1, valid_files > 0) AS ready
FROM unnest(['summaries', 'today', 'ledger', 'done']) AS watches(watch_name) LEFT JOIN matches USING (watch_name)
GROUP BY watch_name
