SELECT policy_id, policy_number, company_name, gross_written_premium,
       (SELECT count(*) FROM policy_endorsements AS e WHERE e.policy_id = p.policy_id) AS endorsements
FROM policy_history AS p
WHERE policy_status = 'ACTIVE'
