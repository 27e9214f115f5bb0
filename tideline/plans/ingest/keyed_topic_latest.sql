SELECT topic, record_key, record_value, topic_partition, record_offset, record_ts
FROM topic_records
WHERE record_key IS NOT NULL
QUALIFY record_value IS NOT NULL AND row_number() OVER (
    PARTITION BY topic, record_key
    ORDER BY record_ts DESC, topic_partition DESC, record_offset DESC
) = 1
