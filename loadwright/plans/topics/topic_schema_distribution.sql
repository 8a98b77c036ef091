WITH messages AS (
-- include message_schema_ids.sql
)
SELECT topic, schema_id, count(*) AS messages, list_sort(list(DISTINCT partition_id)) AS partitions,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY topic) AS percentage,
       row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, schema_id) = 1 AS dominant,
       count(*) OVER (PARTITION BY topic) > 1 AS multiple_schemas
FROM messages
WHERE schema_id IS NOT NULL
GROUP BY topic, schema_id
