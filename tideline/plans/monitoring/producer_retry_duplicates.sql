SELECT
    topic, topic_partition, record_offset,
    first(topic_partition) OVER message AS original_partition,
    first(record_offset) OVER message AS original_offset,
    count(*) OVER message AS copies
FROM (SELECT DISTINCT * FROM topic_records)
WINDOW message AS (
    PARTITION BY topic, record_key, record_value, record_ts
    ORDER BY topic_partition, record_offset
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY row_number() OVER message > 1
