SELECT
    topic_partition,
    record_offset + 1 AS first_missing,
    lead(record_offset) OVER offsets - 1 AS last_missing,
    last_missing - record_offset AS missing_count,
    min(record_ts) AS ts_before,
    lead(min(record_ts)) OVER offsets AS ts_after
FROM bronze_changes
WHERE _change_type = 'insert'
GROUP BY topic_partition, record_offset
WINDOW offsets AS (PARTITION BY topic_partition ORDER BY record_offset)
QUALIFY missing_count > 0
