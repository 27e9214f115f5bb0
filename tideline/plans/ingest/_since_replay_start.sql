-- The deliveries from each partition's first record of 2025-03-30 on.
SELECT *
FROM topic_records
QUALIFY record_offset >= min(record_offset)
    FILTER (record_ts >= TIMESTAMPTZ '2025-03-30 00:00:00+00')
    OVER (PARTITION BY topic, topic_partition)
