WITH decided AS (
  SELECT policy_id,
         list_filter([
           CASE WHEN gross_written_premium > 50000 THEN ['review', 'reinsure'] END,
           CASE WHEN coverage_territory <> 'US' THEN ['review'] END,
           CASE WHEN contains(company_name, 'Marine') AND policy_end_date IS NOT NULL THEN ['marine'] END,
           CASE WHEN isodow(created_date) >= 6 OR hour(created_date) < 9 OR hour(created_date) >= 17
                THEN ['after_hours'] END
         ], lambda branches: branches IS NOT NULL) AS hits,
         if(len(hits) = 0, [['standard']], hits) AS taken
  FROM policy_history
)
SELECT policy_id, taken[1] AS single_routes, list_sort(list_distinct(flatten(taken))) AS multiple_routes,
       flatten(taken) AS all_routes
FROM decided
