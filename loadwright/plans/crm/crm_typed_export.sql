WITH cells AS (
  SELECT * FROM (SELECT load_op, first_name, last_name, email, phone, age, balance, signup_date, lead_score
                 FROM contact_loads)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name,
       count(*) FILTER (value <> '') AS present,
       count(*) FILTER (regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS numbers,
       count(*) FILTER (regexp_full_match(value, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?') AND value >= '0001'
                        AND try_strptime(value, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) IS NOT NULL) AS times,
       CASE WHEN present = 0 THEN 'string'
            WHEN present = count(*) FILTER (regexp_full_match(value, '[+-]?[0-9]{1,18}')) THEN 'bigint'
            WHEN present = numbers THEN 'double'
            WHEN present = times THEN 'timestamp'
            ELSE 'string' END AS inferred_type
FROM cells
GROUP BY column_name
