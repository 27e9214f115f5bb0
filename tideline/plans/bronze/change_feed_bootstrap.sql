WITH feed AS (SELECT * FROM bronze_changes WHERE _commit_version <= 30)
SELECT
    true AS is_snapshot, 'insert' AS change_type, 30::BIGINT AS commit_version,
    record_id, topic_partition, record_offset, ingest_time, record_ts, value_str
FROM {{live_rows}}
UNION ALL
SELECT
    false, _change_type, _commit_version,
    record_id, topic_partition, record_offset, ingest_time, record_ts, value_str
FROM bronze_changes
WHERE _commit_version > 30
