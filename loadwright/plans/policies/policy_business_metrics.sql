WITH policies AS (
-- include named_policies.sql
)
SELECT CASE grouping(policy_status, coverage_territory, broker_name)
         WHEN 3 THEN 'status' WHEN 5 THEN 'territory' WHEN 6 THEN 'broker' ELSE 'all' END AS dimension,
       coalesce(policy_status, coverage_territory, broker_name) AS dimension_value,
       count(*) AS policies, CAST(sum(gross_written_premium) AS DECIMAL(28, 2)) AS total_premium,
       avg(gross_written_premium) AS average_premium, median(CAST(gross_written_premium AS DOUBLE)) AS median_premium
FROM policies
GROUP BY GROUPING SETS ((policy_status), (coverage_territory), (broker_name), ())
