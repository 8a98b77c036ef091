WITH kept AS (
  SELECT event_type, log_level, count(*) AS events FROM audit_events WHERE log_level <> 'DEBUG' GROUP BY ALL
)
SELECT 'table' AS destination, event_type, log_level, events AS delivered, CAST(0 AS BIGINT) AS failed FROM kept
UNION ALL SELECT 'log', event_type, log_level, events, 0 FROM kept
UNION ALL SELECT 'broken', event_type, log_level, 0, events FROM kept
