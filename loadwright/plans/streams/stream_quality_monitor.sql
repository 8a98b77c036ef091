WITH days AS (
  SELECT CAST(received_at AS DATE) AS received_day, count(*) AS total_count,
         count(*) - count(contact_id) AS id_not_null,
         count(*) - count(*) FILTER (lower(load_op) IN ('insert', 'update', 'upsert', 'delete')) AS known_operation,
         count(*) - count(DISTINCT load_seq) AS seq_unique,
         count(*) - count(email) AS email_complete
  FROM contact_loads GROUP BY ALL
)
SELECT received_day, rule_name, total_count, violations,
       100 * violations <= if(rule_name = 'email_complete', 5, 0) * total_count AS passed,
       bool_and(passed) OVER (PARTITION BY received_day) AS day_passed
FROM days UNPIVOT (violations FOR rule_name IN (id_not_null, known_operation, seq_unique, email_complete))
