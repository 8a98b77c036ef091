WITH cells AS (
  SELECT * FROM (SELECT CAST(COLUMNS('_written_premium|_amount') AS DOUBLE) FROM policy_history)
  UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT * FROM (SELECT CAST(age AS DOUBLE) AS age, balance FROM crm_contacts)
  UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(value) AS value_count, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, stddev_samp(value) AS std_value, quantile_cont(value, 0.25) AS q25,
       quantile_cont(value, 0.5) AS median_value, quantile_cont(value, 0.75) AS q75,
       count(*) FILTER (value = 0) AS zero_count, count(*) FILTER (value < 0) AS negative_count,
       count(*) FILTER (value > 0) AS positive_count
FROM (SELECT column_name, CASE WHEN isfinite(number) THEN number END AS value FROM cells)
GROUP BY column_name
