WITH cells AS (
  SELECT * FROM (SELECT * EXCLUDE (contact_id, customer_id, referrer_id, age, balance, opted_in, created_at)
                 FROM crm_contacts)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), lengths AS (
  SELECT column_name, min(length(value)) AS min_length, max(length(value)) AS max_length,
         avg(length(value)) AS avg_length, count(*) FILTER (value = '') AS empty_count,
         count(*) FILTER (regexp_full_match(value, '[\pZ\t-\r\x{85}]*')) AS blank_count
  FROM cells GROUP BY column_name
), tops AS (
  SELECT column_name, list(value ORDER BY n DESC, value)[:5] AS top_values, list(n ORDER BY n DESC)[:5] AS top_counts
  FROM (SELECT column_name, value, count(*) AS n FROM cells WHERE value IS NOT NULL GROUP BY ALL)
  GROUP BY column_name
)
SELECT lengths.*, coalesce(top_values, []) AS top_values, coalesce(top_counts, []) AS top_counts
FROM lengths LEFT JOIN tops USING (column_name)
