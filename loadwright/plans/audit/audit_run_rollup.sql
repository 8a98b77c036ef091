WITH runs AS (
  SELECT dag_id, run_id,
         count(DISTINCT task_id) AS tasks,
         count(DISTINCT task_id) FILTER (event_type = 'TASK_SUCCESS') AS succeeded,
         count(DISTINCT task_id) FILTER (event_type IN ('TASK_SUCCESS', 'TASK_FAILURE')) - succeeded AS failed,
         bool_or(event_type = 'JOB_SUCCESS') AND NOT bool_or(event_type = 'JOB_FAILURE') AS job_ok,
         epoch_us(max(event_ts) FILTER (event_type = 'JOB_END'))
           - epoch_us(min(event_ts) FILTER (event_type = 'JOB_START')) AS micros
  FROM audit_events
  GROUP BY dag_id, run_id
)
SELECT dag_id, run_id, tasks, succeeded, failed, failed = 0 AND job_ok AS success,
       CASE WHEN micros >= 0 THEN micros / 1e6 END AS elapsed_seconds, elapsed_seconds > 1800 AS sla_missed
FROM runs
