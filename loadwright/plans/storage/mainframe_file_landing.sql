WITH raw AS (
  SELECT object_key AS raw_key FROM stored_objects WHERE bucket_name = 'raw'
), picked AS (
  SELECT string_split(object_key, '#')[1] AS feed, object_key, size_bytes,
         string_split(string_split(object_key, '#')[-1], '_')[1] AS op_date_ts,
         feed || '/op_date_ts=' || op_date_ts || '/' AS folder, count(*) OVER (PARTITION BY feed) AS waiting
  FROM stored_objects
  WHERE bucket_name = 'mainframe' AND contains(object_key, '#')
  QUALIFY row_number() OVER (PARTITION BY feed ORDER BY modified_at, object_key) = 1
), decided AS (
  SELECT *,
         CASE WHEN EXISTS (SELECT 1 FROM raw WHERE starts_with(raw_key, 'landing/' || feed || '/op_date_ts='))
                THEN 'busy'
              WHEN EXISTS (SELECT 1 FROM raw WHERE starts_with(raw_key, 'landing/archive/' || folder))
                THEN 'already_archived'
              WHEN size_bytes = 0 THEN 'archive_empty'
              ELSE 'land' END AS action
  FROM picked
)
SELECT feed, object_key, op_date_ts, waiting, action,
       CASE action WHEN 'land' THEN 'landing/' WHEN 'archive_empty' THEN 'landing/archive/' END || folder || object_key
         AS target_key
FROM decided
