SELECT contact_id, customer_id, referrer_id,
       left(COLUMNS(['first_name', 'last_name', 'email', 'phone', 'country_code', 'postal_code', 'ssn', 'card', 'note',
                     'fax']), 8000),
       age, balance, opted_in, created_at
FROM crm_contacts
WHERE opted_in AND country_code = 'US'
