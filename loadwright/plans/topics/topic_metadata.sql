WITH partitions AS (
  SELECT topic, partition_id, min(msg_offset) AS low_mark, max(msg_offset) + 1 AS high_mark,
         high_mark - low_mark AS message_count, count(DISTINCT msg_offset) AS stored_messages
  FROM topic_messages GROUP BY topic, partition_id
)
SELECT *, count(*) OVER (PARTITION BY topic) AS partition_count,
       CAST(sum(message_count) OVER (PARTITION BY topic) AS BIGINT) AS topic_message_count
FROM partitions
