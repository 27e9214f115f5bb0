SELECT
    topic,
    topic_partition,
    min(record_offset) AS first_offset,
    max(record_offset) AS last_offset,
    count(*) AS landed_rows,
    last_offset - first_offset + 1 - count(DISTINCT record_offset) AS skipped_offsets,
    'replay' AS source
FROM topic_records
WHERE topic = 'profiles'
GROUP BY topic, topic_partition
