WITH snapshots AS (
  SELECT list_name, snapshot_date,
         lag(snapshot_date) OVER (PARTITION BY list_name ORDER BY snapshot_date) AS previous_date
  FROM (SELECT DISTINCT list_name, snapshot_date FROM audience_members)
), now AS (
  SELECT list_name, snapshot_date, email FROM audience_members WHERE email IS NOT NULL
), before AS (
  SELECT s.list_name, s.snapshot_date, n.email
  FROM snapshots AS s JOIN now AS n ON n.list_name = s.list_name AND n.snapshot_date = s.previous_date
), sides AS (
  SELECT *, 'now' AS side FROM now
  UNION ALL SELECT *, 'add' FROM now ANTI JOIN before USING (list_name, snapshot_date, email)
  UNION ALL SELECT *, 'remove' FROM before ANTI JOIN now USING (list_name, snapshot_date, email)
)
SELECT list_name, snapshot_date, previous_date,
       count(DISTINCT email) FILTER (side = 'now') AS emails,
       count(DISTINCT email) FILTER (side = 'add') AS new_emails,
       count(*) FILTER (side = 'add') AS add_rows,
       count(DISTINCT email) FILTER (side = 'remove') AS removed_emails,
       count(*) FILTER (side = 'remove') AS remove_rows
FROM snapshots LEFT JOIN sides USING (list_name, snapshot_date)
GROUP BY ALL
