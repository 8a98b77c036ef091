  SELECT p.*, t.lookup_name AS policy_type, b.lookup_name AS broker_name, u.lookup_name AS underwriter,
         d.lookup_name AS product,
         created_date >= TIMESTAMP '2024-01-01' AND policy_status IN ('ACTIVE', 'PENDING_RENEWAL', 'EXPIRED')
           AS is_current
  FROM policy_history AS p
  LEFT JOIN policy_lookups AS t ON t.lookup_table = 'policy_types' AND t.lookup_id = p.policy_type_id
  LEFT JOIN policy_lookups AS b ON b.lookup_table = 'brokers' AND b.lookup_id = p.broker_id
  LEFT JOIN policy_lookups AS u ON u.lookup_table = 'underwriters' AND u.lookup_id = p.underwriter_id
  LEFT JOIN policy_lookups AS d ON d.lookup_table = 'products' AND d.lookup_id = p.product_id
