WITH positioned AS (
  SELECT topic, partition_id, msg_offset, max(msg_offset) OVER whole AS last,
         greatest(min(msg_offset) OVER whole, coalesce(next_offset, 0)) AS position
  FROM topic_messages LEFT JOIN offset_ledger USING (topic, partition_id)
  WINDOW whole AS (PARTITION BY topic, partition_id)
), runs AS (
  SELECT *, (msg_offset - position) // 1000 + 1 AS run_no, position + (run_no - 1) * 1000 AS start_offset,
         least(start_offset + 999, last) AS end_offset
  FROM positioned WHERE msg_offset >= position
)
SELECT topic, partition_id, run_no, start_offset, end_offset, count(DISTINCT msg_offset) AS messages,
       concat_ws('|', 'HEADER', topic, partition_id, start_offset, end_offset, '2024-07-01T00:00:00',
                 end_offset - start_offset + 1) AS header
FROM runs
GROUP BY topic, partition_id, run_no, start_offset, end_offset
