SELECT unnest(['csv', 'json', 'parquet']) AS file_format, contact_id, last_name, note, age, balance, opted_in, created_at
FROM crm_contacts
