WITH counts AS (
  SELECT 'source' AS check_name, count(*) AS observed, min(created_date) AS earliest, max(created_date) AS latest
  FROM policy_history WHERE created_date >= TIMESTAMP '2024-06-30'
  UNION ALL
  SELECT 'policy_freshness', count(*), min(updated_date), max(updated_date)
  FROM policy_history WHERE updated_date >= TIMESTAMP '2024-06-30'
  UNION ALL
  SELECT 'broker_data', count(*), NULL, NULL FROM policy_lookups WHERE lookup_table = 'brokers'
  UNION ALL
  SELECT 'file_feed', count(*), min(modified_at), max(modified_at) FROM stored_objects
  WHERE bucket_name = 'uploads' AND starts_with(object_key, 'daily_feeds/2024-06-30/policy_updates_')
    AND ends_with(object_key, '.csv')
), nulls AS (
  SELECT (SELECT 3 * count(*) - count(policy_number) - count(company_name) - count(created_date) FROM policy_history)
         + (SELECT count(*) FROM policy_lookups WHERE lookup_table = 'policy_types' AND lookup_name IS NULL) AS found
), checks AS (
  SELECT *, observed >= 1 AS passed FROM counts
  UNION ALL
  SELECT 'dependencies', count(*), NULL, NULL, count(*) >= 2 AND count(*) FILTER (check_name = 'broker_data') = 1
  FROM counts WHERE check_name <> 'source' AND observed >= 1
  UNION ALL
  SELECT 'schema', found, NULL, NULL, found = 0 FROM nulls
)
SELECT * FROM checks
UNION ALL
SELECT 'overall', count(*), NULL, NULL, count(*) = 3
FROM checks WHERE passed AND check_name IN ('source', 'dependencies', 'schema')
