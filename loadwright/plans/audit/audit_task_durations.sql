SELECT dag_id, run_id, task_id,
       min(event_ts) FILTER (event_type = 'TASK_START') AS started_at,
       max(event_ts) FILTER (event_type = 'TASK_END') AS ended_at,
       count(DISTINCT event_ts) FILTER (event_type = 'TASK_START') AS attempts,
       CASE WHEN ended_at >= started_at THEN (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 END AS elapsed_seconds,
       coalesce(first(['failed', 'success', 'skipped'][verdict] ORDER BY event_ts DESC, verdict)
                  FILTER (verdict IS NOT NULL), 'unfinished') AS outcome
FROM (SELECT *, list_position(['TASK_FAILURE', 'TASK_SUCCESS', 'TASK_SKIP'], event_type) AS verdict FROM audit_events)
WHERE task_id IS NOT NULL
  AND event_type IN ('TASK_START', 'TASK_END', 'TASK_SUCCESS', 'TASK_FAILURE', 'TASK_RETRY', 'TASK_SKIP')
GROUP BY dag_id, run_id, task_id
