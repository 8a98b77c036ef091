WITH events AS (
  SELECT DISTINCT *, CASE WHEN json_valid(details) THEN details END AS doc
  FROM audit_events WHERE task_id = 'send_files' AND event_type IN ('TASK_SUCCESS', 'TASK_FAILURE')
), transfers AS (
  SELECT CASE json_type(doc, '$.result.destination') WHEN 'VARCHAR' THEN doc ->> '$.result.destination' END
           AS destination,
         CASE WHEN json_type(doc, '$.result.file_size') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(doc ->> '$.result.file_size' AS BIGINT) END AS file_size,
         CASE WHEN json_type(doc, '$.result.bytes_transferred') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(doc ->> '$.result.bytes_transferred' AS BIGINT) END AS moved,
         coalesce(event_type = 'TASK_SUCCESS' AND file_size = moved, false) AS ok,
         if(isnan(duration_seconds), 0, duration_seconds) AS seconds
  FROM events
)
SELECT destination, count(*) AS transfers, count(*) FILTER (ok) AS verified, count(*) FILTER (NOT ok) AS failed,
       bool_and(ok) AS success, CAST(coalesce(sum(moved) FILTER (ok), 0) AS BIGINT) AS total_bytes,
       if(sum(seconds) FILTER (ok) > 0, total_bytes / 1048576 / sum(seconds) FILTER (ok), 0) AS mb_per_second
FROM transfers
GROUP BY destination
