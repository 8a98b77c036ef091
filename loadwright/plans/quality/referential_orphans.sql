WITH refs AS (
  SELECT 'policy_types' AS relation, policy_type_id AS value FROM policy_history
  UNION ALL SELECT 'brokers', broker_id FROM policy_history
  UNION ALL SELECT 'underwriters', underwriter_id FROM policy_history
  UNION ALL SELECT 'products', product_id FROM policy_history
  UNION ALL SELECT 'endorsements', policy_id FROM policy_endorsements
  UNION ALL SELECT 'referrers', referrer_id FROM crm_contacts
), parents AS (
  SELECT lookup_table AS relation, lookup_id AS value FROM policy_lookups
  WHERE lookup_table NOT IN ('endorsements', 'referrers')
  UNION ALL SELECT 'endorsements', policy_id FROM policy_history
  UNION ALL SELECT 'referrers', contact_id FROM crm_contacts
)
SELECT relation, count(DISTINCT value) AS orphan_count, count(value) AS orphan_rows, count(value) = 0 AS passed,
       list_sort(list_distinct(list(value)))[:10] AS examples
FROM unnest(['policy_types', 'brokers', 'underwriters', 'products', 'endorsements', 'referrers']) AS names(relation)
LEFT JOIN (SELECT * FROM refs ANTI JOIN parents USING (relation, value)) USING (relation)
GROUP BY relation
