WITH winners AS (
  SELECT * FROM contact_loads WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_seq DESC) = 1
), actions AS (
  SELECT c.*, w,
         CASE WHEN w.customer_id IS NULL THEN 'unchanged'
              WHEN count(*) OVER (PARTITION BY c.customer_id) = 1 THEN 'updated'
              ELSE 'ambiguous' END AS action
  FROM crm_contacts AS c LEFT JOIN winners AS w ON w.customer_id = c.customer_id
)
SELECT contact_id, customer_id, last_name, email, phone, action FROM actions WHERE action <> 'updated'
UNION ALL
SELECT contact_id, customer_id, w.last_name, w.email, w.phone, action FROM actions WHERE action = 'updated'
UNION ALL
SELECT NULL, customer_id, last_name, email, phone, 'inserted' FROM winners ANTI JOIN crm_contacts USING (customer_id)
