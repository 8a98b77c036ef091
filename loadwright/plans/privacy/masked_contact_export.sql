SELECT contact_id, customer_id, country_code,
       regexp_replace(regexp_replace(regexp_replace(COLUMNS(['last_name', 'email', 'phone', 'ssn', 'card']),
         '\p{Lu}', 'X', 'g'), '[\p{Ll}\p{Lt}\p{Lm}\p{Lo}]', 'x', 'g'), '\p{Nd}', 'n', 'g')
FROM crm_contacts
WHERE customer_id IS NOT NULL
