WITH messages AS (
-- include message_schema_ids.sql
), marks AS (
  SELECT topic, partition_id, min(msg_offset) AS low, max(msg_offset) + 1 AS high FROM messages GROUP BY ALL
), probes AS (
  SELECT topic, partition_id, unnest(range(low, high, greatest((high - low) // 50, 1))[:50]) AS probe_offset FROM marks
)
SELECT p.topic, p.partition_id, probe_offset, msg_offset, schema_id,
       count(DISTINCT schema_id) OVER (PARTITION BY p.topic, p.partition_id) > 1 AS multiple_schemas
FROM probes AS p
ASOF JOIN messages AS m ON p.topic = m.topic AND p.partition_id = m.partition_id AND probe_offset <= msg_offset
