  SELECT topic, partition_id, msg_offset,
         CASE WHEN octet_length(msg_value) >= 5 AND starts_with(hex(msg_value), '00')
              THEN CAST('0x' || substr(hex(msg_value), 3, 8) AS BIGINT) END AS frame_id,
         CAST(CAST(list_filter(headers, lambda h: lower(h.header_key) IN ('schema-id', 'schema_id')
                     AND regexp_full_match(CAST(h.header_value AS VARCHAR), '[0-9]{1,18}'))[1].header_value
                   AS VARCHAR) AS BIGINT) AS header_id,
         coalesce(frame_id, header_id) AS schema_id
  FROM (SELECT DISTINCT * FROM topic_messages)
