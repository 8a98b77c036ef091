SELECT load_seq, contact_id, result, success
FROM (
-- include load_results.sql
)
