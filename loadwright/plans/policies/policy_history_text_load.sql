WITH policies AS (
-- include named_policies.sql
), records AS (
  SELECT *, list_bool_or(list_transform([policy_number, company_name, policy_type],
                                        lambda field: regexp_full_match(coalesce(field, ''), '[ \r\n]*'))) AS lacks
  FROM policies WHERE is_current
)
SELECT CAST(created_date AS DATE) AS created_day, count(*) AS records,
       count(DISTINCT policy_number) AS distinct_numbers, count(*) FILTER (lacks) AS incomplete,
       CAST(coalesce(sum(gross_written_premium), 0) AS DECIMAL(28, 2)) AS gross_premium
FROM records
WHERE EXISTS (SELECT 1 FROM policy_history WHERE created_date >= TIMESTAMP '2024-06-30')
  AND (SELECT count(*) >= 100 AND 10 * count(*) FILTER (lacks) <= count(*) FROM records)
GROUP BY ALL
