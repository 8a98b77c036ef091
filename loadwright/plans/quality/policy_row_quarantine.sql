SELECT policy_id,
       if(policy_status IS NULL OR policy_start_date IS NULL OR gross_written_premium IS NULL, ['null_record'], [])
         || if(regexp_full_match(company_name, ' *'), ['blank_company'], [])
         || if(gross_written_premium < 0, ['negative_premium'], [])
         || if(policy_end_date <= policy_start_date, ['date_order'], []) AS failed_rules,
       if(len(failed_rules) = 0, 'clean', 'quarantine') AS destination
FROM policy_history
