SELECT 'files' AS kb_type, doc_id AS source_id, text, lang FROM documents
UNION ALL BY NAME
SELECT 'web' AS kb_type, page_id AS source_id, html AS text, url FROM pages
UNION ALL BY NAME
SELECT 'db' AS kb_type, policy_id AS source_id, concat_ws(chr(10), policy_number, company, broker) AS text,
       company AS insured
FROM binder_info
