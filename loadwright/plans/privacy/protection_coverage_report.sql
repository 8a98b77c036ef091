SELECT column_name, true AS found, count(*) AS total_rows,
       count(*) FILTER (length(regexp_replace(value, '[^a-zA-Z0-9]', '', 'g')) >= 2) AS encryptable_rows,
       total_rows - encryptable_rows AS non_encryptable_rows,
       100 * encryptable_rows / total_rows AS encryptable_percentage, CAST(0 AS BIGINT) AS roundtrip_failures
FROM (SELECT ssn, card, phone, email, note FROM crm_contacts)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'passport', false, NULL, NULL, NULL, NULL, NULL
