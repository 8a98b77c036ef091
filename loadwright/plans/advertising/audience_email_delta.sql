WITH aged AS (
  SELECT *, dense_rank() OVER (PARTITION BY list_name ORDER BY snapshot_date DESC) AS age FROM audience_members
)
SELECT list_name, CASE age WHEN 1 THEN 'add' ELSE 'remove' END AS change,
       email, phone, first_name, last_name, country_code, postal_code
FROM aged AS a
WHERE age <= 2 AND email IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM aged AS b WHERE b.list_name = a.list_name AND b.email = a.email AND b.age = 3 - a.age)
