SELECT CASE WHEN error_message ILIKE '%duplicate%' THEN 'DUPLICATE_VALUE'
            WHEN error_message ILIKE '%required%' THEN 'REQUIRED_FIELD'
            WHEN error_message ILIKE '%invalid%' THEN 'INVALID_VALUE'
            ELSE 'UNKNOWN' END AS error_type,
       nullif(regexp_extract(error_message, 'Error Code:[[:space:]]*(\w+)', 1), '') AS error_code,
       nullif(regexp_extract(error_message, 'Field:[[:space:]]*(\w+)', 1), '') AS field_name,
       count(*) AS errors, count(DISTINCT dag_id) AS workflows, max(event_ts) AS last_seen
FROM (SELECT DISTINCT * FROM audit_events WHERE error_message IS NOT NULL)
GROUP BY ALL
