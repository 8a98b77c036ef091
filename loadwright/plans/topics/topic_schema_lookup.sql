WITH messages AS (
-- include message_schema_ids.sql
)
SELECT topic, partition_id, msg_offset, schema_id,
       CASE WHEN frame_id IS NOT NULL THEN 'frame' WHEN header_id IS NOT NULL THEN 'header' END AS id_source,
       subject, schema_version, schema_type
FROM messages LEFT JOIN schema_registry USING (schema_id)
