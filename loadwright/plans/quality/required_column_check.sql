WITH required(table_name, column_name, kind, nullable) AS (
  VALUES ('policy_history', 'policy_number', 'varchar', false), ('policy_history', 'company_name', 'varchar', false),
         ('policy_history', 'created_date', 'timestamp', false), ('policy_history', 'policy_type_id', 'integer', true),
         ('policy_history', 'policy_end_date', 'timestamp', true), ('policy_history', 'policy_status', 'varchar', false),
         ('policy_history', 'account_number', 'varchar', false),
         ('policy_lookups', 'lookup_id', 'integer', false), ('policy_lookups', 'lookup_name', 'varchar', false)
), kinds AS (
  SELECT column_name, if(column_type IN ('BIGINT', 'INTEGER'), 'integer', lower(column_type)) AS actual_kind
  FROM (SELECT * FROM (DESCRIBE policy_history) UNION ALL SELECT * FROM (DESCRIBE policy_lookups))
), nulls(column_name, null_count) AS (
  SELECT * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM policy_history) ON COLUMNS(*))
  UNION ALL
  SELECT * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM policy_lookups) ON COLUMNS(*))
)
SELECT table_name, column_name, actual_kind, null_count,
       CASE WHEN actual_kind IS NULL THEN 'missing'
            WHEN actual_kind <> kind THEN 'type'
            WHEN null_count > 0 AND NOT nullable THEN 'nulls' END AS issue
FROM required LEFT JOIN kinds USING (column_name) LEFT JOIN nulls USING (column_name)
