SELECT topic_partition,
       lag(topic_offset) OVER in_order + 1 AS first_missing,
       topic_offset - 1 AS last_missing,
       topic_offset - lag(topic_offset) OVER in_order - 1 AS missing_count,
       lag(received_at) OVER in_order AS received_before,
       received_at AS received_after
FROM wallet_messages
WINDOW in_order AS (PARTITION BY topic_partition ORDER BY topic_offset)
QUALIFY missing_count > 0
