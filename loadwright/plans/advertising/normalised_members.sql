  SELECT list_name, snapshot_date, country_code, postal_code,
         nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS digits,
         nullif(regexp_replace(lower(replace(COLUMNS(['email', 'first_name', 'last_name']), 'İ', 'i' || chr(775))),
                               '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'), '')
  FROM audience_members
