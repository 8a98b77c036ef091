WITH rolled_up AS (
-- include audit_run_rollup.sql
), due AS (
  SELECT dag_id, run_id, NOT bool_or(event_type IN ('JOB_END', 'JOB_SUCCESS', 'JOB_FAILURE')) AS open,
         first(error_message ORDER BY event_ts DESC, error_message DESC) FILTER (error_message IS NOT NULL) AS error
  FROM audit_events
  GROUP BY dag_id, run_id
  HAVING NOT open OR min(event_ts) < TIMESTAMP '2024-07-01' - INTERVAL 30 MINUTE
)
SELECT dag_id, run_id,
       unnest(list_distinct([CASE WHEN failed > 0 THEN 'pager' END,
                             CASE WHEN NOT success THEN 'email' END,
                             CASE WHEN NOT success OR sla_missed OR open THEN 'chat' END])) AS channel,
       regexp_replace(concat(dag_id, if(open, ' is overdue', if(success, ' was late', ' did not succeed')),
                             ': run ', run_id),
                      '[\r\n]', ' ', 'g') AS subject,
       concat(succeeded, ' of ', tasks, ' tasks succeeded and ', failed, ' failed.', chr(10),
              'Seconds taken: ', printf('%.0f', elapsed_seconds), chr(10),
              'Latest error: ', regexp_replace(error, '[\r\n]', ' ', 'g')) AS body
FROM rolled_up JOIN due USING (dag_id, run_id)
