WITH with_email AS (
  SELECT *, count(*) OVER () >= 100 AS uppers, count(fax) OVER () > 0 AS requires_fax
  FROM crm_contacts WHERE email IS NOT NULL
), remaining AS (
  SELECT *, bool_or(country_code IS NULL) OVER () AS fills FROM with_email WHERE fax IS NOT NULL OR NOT requires_fax
)
SELECT contact_id, email,
       coalesce(if(uppers, translate(country_code, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                   country_code), 'US') AS country_code,
       ['drop_null_email'] || if(uppers, ['upper_country'], []) || if(requires_fax, ['require_fax'], [])
         || if(fills, ['fill_country'], []) AS applied
FROM remaining
