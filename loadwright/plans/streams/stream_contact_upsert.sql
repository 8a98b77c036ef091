WITH deciding AS (
  SELECT * FROM contact_loads
  WHERE contact_id IS NOT NULL AND lower(load_op) IN ('insert', 'update', 'upsert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY load_seq DESC) = 1
)
SELECT contact_id, first_name, last_name, email, phone, load_seq AS last_seq FROM deciding
WHERE lower(load_op) <> 'delete'
UNION ALL
SELECT contact_id, first_name, last_name, email, phone, NULL FROM crm_contacts ANTI JOIN deciding USING (contact_id)
