WITH policies AS (
-- include named_policies.sql
), formatted AS (
  SELECT * EXCLUDE (gross_written_premium, net_written_premium, deductible_amount),
         list_transform([gross_written_premium, net_written_premium, deductible_amount],
                        lambda amount: '$' || if(amount < 0, '-', '')
                          || format('{:,}', CAST(trunc(abs(amount)) AS BIGINT))
                          || right(CAST(amount AS VARCHAR), 3)) AS money
  FROM policies
)
SELECT policy_id, strftime(created_date, '%Y/%m/%d') AS folder,
       array_to_string(list_transform([
         repeat('=', 37), 'POLICY RECORD', repeat('=', 37),
         concat('Policy Number: ', policy_number), concat('Company: ', company_name),
         concat('Policy Type: ', policy_type), concat('Coverage Territory: ', coverage_territory),
         concat('Broker: ', broker_name), '',
         'COVERAGE DETAILS:', concat('Start Date: ', policy_start_date), concat('End Date: ', policy_end_date),
         concat('Status: ', policy_status), '',
         'FINANCIAL INFORMATION:', concat('Gross Written Premium: ', money[1]),
         concat('Net Written Premium: ', money[2]), concat('Deductible: ', money[3]), '',
         'ADDITIONAL DETAILS:', concat('Coverage Limits: ', coverage_limits), '',
         'PROCESSING METADATA:', concat('Created: ', strftime(created_date, '%Y-%m-%d %H:%M:%S')),
         concat('Last Updated: ', strftime(updated_date, '%Y-%m-%d %H:%M:%S')), 'Extracted: 2024-07-01 00:00:00',
         repeat('=', 37)
       ], lambda line: regexp_replace(line, '[\r\n]', ' ', 'g')), chr(10)) AS record
FROM formatted
