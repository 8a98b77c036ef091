WITH members AS (
-- include normalised_members.sql
), snapshots AS (
  SELECT list_name, snapshot_date,
         lag(snapshot_date) OVER (PARTITION BY list_name ORDER BY snapshot_date) AS previous_date
  FROM (SELECT DISTINCT list_name, snapshot_date FROM members)
), now AS (
  SELECT DISTINCT list_name, snapshot_date, sha256(email) AS hashed_email FROM members WHERE email IS NOT NULL
), before AS (
  SELECT s.list_name, s.snapshot_date, n.hashed_email
  FROM snapshots AS s JOIN now AS n ON n.list_name = s.list_name AND n.snapshot_date = s.previous_date
)
SELECT list_name, snapshot_date, hashed_email, if(previous_date IS NULL, 'CREATE', 'ADD') AS job_type
FROM (SELECT * FROM now EXCEPT SELECT * FROM before) JOIN snapshots USING (list_name, snapshot_date)
UNION ALL
SELECT *, 'REMOVE' FROM (SELECT * FROM before EXCEPT SELECT * FROM now)
