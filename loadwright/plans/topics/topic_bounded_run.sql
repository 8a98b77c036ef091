WITH marks AS (
  SELECT topic, partition_id, min(msg_offset) AS low, max(msg_offset) AS last FROM topic_messages GROUP BY ALL
), planned AS (
  SELECT *, greatest(low, coalesce(next_offset, 0)) AS first_due, least(first_due + 999, last) AS last_due,
         last IS NOT NULL AND first_due <= last_due AS reads
  FROM marks FULL JOIN offset_ledger USING (topic, partition_id)
)
SELECT topic, partition_id, CASE WHEN reads THEN first_due END AS start_offset,
       CASE WHEN reads THEN last_due END AS end_offset,
       (SELECT count(DISTINCT msg_offset) FROM topic_messages AS m
        WHERE m.topic = p.topic AND m.partition_id = p.partition_id AND msg_offset BETWEEN first_due AND last_due)
         AS messages,
       if(reads, last_due + 1, coalesce(p.next_offset, 0)) AS next_offset,
       if(reads, 'processed', coalesce(p.status, 'new')) AS status, p.next_offset IS NULL AS added
FROM planned AS p
