WITH columns AS (
  SELECT 'policy_history' AS table_name, *, row_number() OVER () AS ordinal FROM (DESCRIBE policy_history)
  UNION ALL
  SELECT 'crm_contacts', *, row_number() OVER () FROM (DESCRIBE crm_contacts)
), cells AS (
  SELECT 'policy_history' AS table_name, * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM policy_history)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'crm_contacts', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM crm_contacts)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, CAST(ordinal AS INT) AS ordinal,
       CASE WHEN column_type IN ('BIGINT', 'DOUBLE', 'TIMESTAMP', 'DATE') THEN column_type
            WHEN column_type = 'INTEGER' THEN 'INT' WHEN column_type = 'BOOLEAN' THEN 'BOOL' ELSE 'TEXT' END AS sql_type,
       EXISTS (SELECT 1 FROM cells AS v
               WHERE v.table_name = c.table_name AND v.column_name = c.column_name
                 AND (value IS NULL OR column_type = 'DOUBLE' AND value IN ('nan', '-nan'))) AS nullable
FROM columns AS c
