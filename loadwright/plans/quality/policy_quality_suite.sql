WITH measured AS (
  SELECT 'required' AS rule_name,
         CAST(2 * count(*) - count(policy_status) - count(policy_start_date) AS DOUBLE) AS observed, 0 AS allowed
  FROM policy_history
  UNION ALL
  SELECT 'unique_term', sum(n - 1), 0 FROM (SELECT count(*) AS n FROM policy_history GROUP BY policy_number, policy_type_id)
  UNION ALL
  SELECT 'premium_range', count(*), 0 FROM policy_history WHERE gross_written_premium < 0
  UNION ALL
  SELECT 'known_broker', count(DISTINCT broker_id), 0 FROM policy_history
  WHERE broker_id NOT IN (SELECT lookup_id FROM policy_lookups WHERE lookup_table = 'brokers')
  UNION ALL
  SELECT 'net_within_gross', count(*), 0 FROM policy_history WHERE net_written_premium > gross_written_premium
  UNION ALL
  SELECT 'fresh', (epoch_us(TIMESTAMP '2024-07-01') - epoch_us(max(created_date))) / 3.6e9, 24 FROM policy_history
  UNION ALL
  SELECT 'commission_range', NULL, NULL
), rules AS (
  SELECT rule_name, observed, coalesce(observed <= allowed, false) AS passed, allowed IS NULL AS errored FROM measured
)
SELECT *, avg(CAST(passed AS INT)) OVER () AS pass_rate, pass_rate >= 0.95 AS suite_passed
FROM rules
WHERE EXISTS (SELECT 1 FROM policy_history)
