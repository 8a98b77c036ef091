SELECT CAST(created_at AS DATE) AS signup_day, count(*) AS user_count, count(DISTINCT email) AS unique_emails,
       count(*) - count(email) AS null_emails
FROM crm_contacts
WHERE created_at >= TIMESTAMP '2024-01-01'
GROUP BY ALL
