WITH measured AS (
  SELECT 'policy_history' AS table_name, count(*) FILTER (policy_status = 'ACTIVE') AS row_count,
         max(created_date) AS latest
  FROM policy_history
  UNION ALL SELECT 'crm_contacts', count(email), max(created_at) FROM crm_contacts
  UNION ALL SELECT 'audit_events', count(*) FILTER (log_level = 'ERROR'), max(event_ts) FROM audit_events
  UNION ALL SELECT 'events', count(*), max(ts) FROM events
  UNION ALL SELECT 'daily_reports', NULL, NULL
)
SELECT table_name, row_count IS NOT NULL AS table_exists, row_count, latest,
       (epoch_us(TIMESTAMP '2024-07-01') - epoch_us(latest)) / 3.6e9 AS age_hours,
       coalesce(row_count >= 100 AND age_hours <= 25, false) AS ready
FROM measured
