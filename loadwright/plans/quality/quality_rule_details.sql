WITH measured AS (
  SELECT count(*) AS total_count, unnest([
    {rule_name: 'email_present', column_name: 'email', sound: count(email), averaged_over: NULL},
    ('keys_present', 'contact_id', count(contact_id), NULL),
    ('required', 'customer_id', count(customer_id), NULL),
    ('required', 'last_name', count(last_name), NULL),
    ('required', 'balance', count(balance) FILTER (NOT isnan(balance)), NULL),
    ('phone_filled', 'phone', count(phone), 1),
    ('profile_filled', 'first_name', count(first_name), 4),
    ('profile_filled', 'age', count(age), 4),
    ('profile_filled', 'fax', count(fax), 4),
    ('customer_once', 'customer_id', count(DISTINCT [customer_id]), NULL)
  ], recursive := true)
  FROM crm_contacts
)
SELECT rule_name, column_name, total_count - sound AS violations, total_count,
       violations / total_count AS violation_share,
       sum(sound) OVER whole_rule / (total_count * averaged_over) AS completeness,
       coalesce(completeness >= 0.95, min(sound) OVER whole_rule = total_count) AS passed
FROM measured
WHERE total_count > 0
WINDOW whole_rule AS (PARTITION BY rule_name)
