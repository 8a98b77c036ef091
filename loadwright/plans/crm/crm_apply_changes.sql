WITH decided AS (
-- include load_results.sql
), last_success AS (
  SELECT * FROM decided WHERE success QUALIFY load_seq = max(load_seq) OVER (PARTITION BY contact_id)
)
SELECT contact_id, first_name, last_name, email, phone, load_seq AS last_seq FROM last_success WHERE result <> 'deleted'
UNION ALL
SELECT contact_id, first_name, last_name, email, phone, NULL FROM crm_contacts ANTI JOIN last_success USING (contact_id)
