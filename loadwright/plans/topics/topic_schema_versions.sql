WITH messages AS (
-- include message_schema_ids.sql
), usage AS (
  SELECT topic, schema_id, count(*) AS messages,
         (SELECT max(schema_version) FROM schema_registry WHERE subject = topic || '-value') AS latest_version
  FROM messages
  WHERE schema_id IS NOT NULL
  GROUP BY topic, schema_id
)
SELECT topic, schema_id, messages, schema_version, latest_version,
       CASE WHEN subject IS NULL THEN 'unregistered'
            WHEN subject <> topic || '-value' THEN 'foreign'
            WHEN schema_version = latest_version THEN 'current'
            ELSE 'outdated' END AS standing
FROM usage LEFT JOIN schema_registry USING (schema_id)
