WITH cells AS (
  SELECT * FROM (SELECT CAST(COLUMNS('_date$') AS TIMESTAMP) FROM policy_history)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), counted AS (
  SELECT *, count(value) OVER (PARTITION BY column_name, year(value)) AS in_year,
         count(value) OVER (PARTITION BY column_name, month(value)) AS in_month,
         count(value) OVER (PARTITION BY column_name, isodow(value)) AS on_weekday
  FROM cells
)
SELECT column_name, min(value) AS min_value, max(value) AS max_value,
       (epoch_us(max_value) - epoch_us(min_value)) // 86400000000 AS range_days,
       CAST(first(year(value) ORDER BY in_year DESC, year(value)) AS INT) AS common_year,
       CAST(first(month(value) ORDER BY in_month DESC, month(value)) AS INT) AS common_month,
       CAST(first(isodow(value) - 1 ORDER BY on_weekday DESC, isodow(value)) AS INT) AS common_weekday
FROM counted
GROUP BY column_name
