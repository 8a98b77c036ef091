SELECT 'enough_records' AS check_name, count(*) AS observed, count(*) >= 100 AS passed FROM contact_loads
UNION ALL SELECT 'no_missing_ids', count(*), count(*) = 0 FROM contact_loads WHERE contact_id IS NULL
UNION ALL SELECT 'no_missing_emails', count(*), count(*) = 0 FROM contact_loads WHERE email IS NULL
UNION ALL SELECT 'some_deletes', count(*), count(*) > 0 FROM contact_loads WHERE load_op = 'delete'
UNION ALL
SELECT 'no_resent_records', count(*), count(*) = 0
FROM (SELECT * FROM contact_loads QUALIFY row_number() OVER (PARTITION BY load_seq) > 1)
