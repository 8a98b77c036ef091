WITH counted AS (
  SELECT 'customer_id_not_null' AS rule_name, count(*) - count(customer_id) AS violations FROM crm_contacts
  UNION ALL
  SELECT 'email_unique', count(*) - (SELECT count(*) FROM (SELECT DISTINCT email FROM crm_contacts)) FROM crm_contacts
  UNION ALL
  SELECT 'age_range', count(*) FROM crm_contacts WHERE age NOT BETWEEN 18 AND 120
  UNION ALL
  SELECT 'email_pattern', count(*) FROM crm_contacts
  WHERE email IS NULL OR NOT regexp_full_match(email, '[\pL\p{Nd}_.-]+@[\pL\p{Nd}_.-]+\.[a-zA-Z]{2,}')
), rules AS (
  SELECT *, NULL AS completeness, violations = 0 AS passed FROM counted
  UNION ALL
  SELECT 'data_completeness', cells - filled, filled / cells, 100 * filled >= 95 * cells
  FROM (SELECT 3 * count(*) AS cells, count(customer_id) + count(last_name) + count(email) AS filled FROM crm_contacts)
)
SELECT *, (SELECT count(*) FROM crm_contacts) AS total_count, avg(CAST(passed AS INT)) OVER () AS pass_rate,
       pass_rate >= 0.90 AS suite_passed
FROM rules
WHERE EXISTS (SELECT 1 FROM crm_contacts)
