SELECT 'range' AS filter_name, contact_id, created_at FROM crm_contacts
WHERE created_at > TIMESTAMP '2024-03-01' AND created_at < TIMESTAMP '2024-03-31'
UNION ALL
SELECT 'range_days', contact_id, created_at FROM crm_contacts
WHERE created_at > TIMESTAMP '2024-03-01' AND created_at < TIMESTAMP '2024-03-31 23:59:59.999'
UNION ALL
SELECT 'all_of', contact_id, created_at FROM crm_contacts
WHERE country_code = 'US' AND age BETWEEN 65 AND 120 AND contains(email, 'example.org')
UNION ALL
SELECT 'any_of', contact_id, created_at FROM crm_contacts
WHERE age < 18 OR age > 120 OR country_code <> 'US' OR card IS NOT NULL
UNION ALL
SELECT 'half_range', contact_id, created_at FROM crm_contacts
