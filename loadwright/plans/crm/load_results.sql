  WITH records AS (
    SELECT DISTINCT *, lower(load_op) AS op FROM contact_loads
  ), states AS (
    SELECT *,
           coalesce(last_value(CASE WHEN op IN ('insert', 'upsert') THEN true WHEN op = 'delete' THEN false END
                               IGNORE NULLS)
                      OVER (PARTITION BY contact_id ORDER BY load_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                    contact_id IN (SELECT contact_id FROM crm_contacts)) AS present
    FROM records
  )
  SELECT *,
         CASE WHEN op IS NULL OR op NOT IN ('insert', 'update', 'upsert', 'delete') THEN 'bad_operation'
              WHEN contact_id IS NULL THEN 'missing_id'
              WHEN op = 'insert' AND present THEN 'already_exists'
              WHEN op IN ('update', 'delete') AND NOT present THEN 'not_found'
              WHEN op = 'delete' THEN 'deleted'
              WHEN NOT present THEN 'created'
              ELSE 'updated' END AS result,
         result IN ('deleted', 'created', 'updated') AS success
  FROM states
