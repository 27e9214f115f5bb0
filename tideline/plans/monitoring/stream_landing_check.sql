SELECT
    topic_partition,
    record_offset,
    sent.record_ts,
    min(_commit_timestamp) AS landed_at,
    CASE
        WHEN landed_at IS NULL THEN 'pending'
        WHEN landed_at <= sent.record_ts + INTERVAL 24 HOURS THEN 'on_time'
        ELSE 'late'
    END AS status
FROM topic_records AS sent
LEFT JOIN (SELECT * FROM bronze_changes WHERE _change_type = 'insert')
    USING (topic_partition, record_offset)
WHERE sent.topic = 'profiles'
GROUP BY topic_partition, record_offset, sent.record_ts
