SELECT dag_id, count(*) AS runs, count(*) FILTER (success) AS succeeded, count(*) FILTER (NOT success) AS failed,
       count(*) FILTER (sla_missed) AS late,
       quantile_cont(elapsed_seconds, 0.5) AS median_seconds, quantile_cont(elapsed_seconds, 0.95) AS p95_seconds
FROM (
-- include audit_run_rollup.sql
)
GROUP BY dag_id
