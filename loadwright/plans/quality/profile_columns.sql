WITH cells AS (
  SELECT * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR)
                 FROM (SELECT * REPLACE (if(isnan(balance), NULL, balance + 0.0) AS balance) FROM crm_contacts))
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) AS total_rows, count(*) - count(value) AS null_count, null_count / total_rows AS null_share,
       count(DISTINCT value) AS unique_count, unique_count / total_rows AS unique_share,
       CASE column_name WHEN 'opted_in' THEN count(*) FILTER (value = 'true') END AS true_count,
       CASE column_name WHEN 'opted_in' THEN count(*) FILTER (value = 'false') END AS false_count,
       true_count / nullif(true_count + false_count, 0) AS true_share
FROM cells
GROUP BY column_name
