WITH numbered AS (
  SELECT policy_id, policy_number, policy_status, created_date,
         row_number() OVER (ORDER BY created_date, policy_id) - 1 AS position
  FROM policy_history
)
SELECT * FROM numbered
WHERE position IN (SELECT step * (SELECT count(*) FROM policy_history) // 100 FROM range(100) AS steps(step))
