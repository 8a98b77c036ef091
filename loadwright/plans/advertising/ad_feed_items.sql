SELECT * FROM (
  SELECT p_partkey AS item_id, 1 AS attribute_id, 'p_name' AS attribute_name, p_name AS string_value FROM part
  UNION ALL SELECT p_partkey, 2, 'p_brand', p_brand FROM part
  UNION ALL SELECT p_partkey, 4, 'p_type', p_type FROM part
  UNION ALL SELECT p_partkey, 5, 'p_size', CAST(p_size AS VARCHAR) FROM part
)
WHERE string_value IS NOT NULL
