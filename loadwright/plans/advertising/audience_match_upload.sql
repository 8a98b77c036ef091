WITH members AS (
-- include normalised_members.sql
)
SELECT list_name, sha256(email) AS hashed_email,
       sha256(if(length(digits) = 10, '1' || digits, digits)) AS hashed_phone,
       sha256(first_name) AS hashed_first_name, sha256(last_name) AS hashed_last_name, country_code, postal_code
FROM members
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY list_name)
