WITH landed AS (
    SELECT topic_partition, max(record_offset) AS landed_offset
    FROM bronze_changes
    WHERE _change_type = 'insert'
    GROUP BY topic_partition
),
held AS (
    SELECT *, landed_offset IS NULL OR record_offset > landed_offset AS is_pending
    FROM (SELECT * FROM topic_records WHERE topic = 'profiles')
    FULL JOIN landed USING (topic_partition)
)
SELECT
    topic_partition,
    min(record_offset) AS earliest_offset,
    max(record_offset) AS latest_offset,
    landed_offset,
    count(DISTINCT record_offset) FILTER (is_pending) AS pending_records,
    min(record_ts) FILTER (is_pending) AS oldest_pending_ts,
    greatest(coalesce(earliest_offset - landed_offset - 1, 0), 0) AS expired_offsets
FROM held
GROUP BY topic_partition, landed_offset
