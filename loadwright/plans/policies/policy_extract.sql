WITH policies AS (
-- include named_policies.sql
), endorsed AS (
  SELECT policy_id, string_agg(endorsement_description, '; ' ORDER BY endorsement_id) AS endorsements
  FROM policy_endorsements GROUP BY policy_id
)
SELECT policy_id, policy_number, company_name AS company, policy_type, coverage_territory, broker_name,
       policy_start_date, policy_end_date, gross_written_premium, net_written_premium, deductible_amount,
       policy_status, created_date, updated_date,
       'Coverage Limits: ' || coalesce(coverage_limits, 'N/A')
         || '; Retention: ' || coalesce(CAST(retention_amount AS VARCHAR), '0')
         || '; Underwriter: ' || coalesce(underwriter, 'N/A')
         || '; Product: ' || coalesce(product, 'N/A')
         || '; Endorsements: ' || coalesce(endorsements, 'None') AS policy_details
FROM policies LEFT JOIN endorsed USING (policy_id)
WHERE is_current
