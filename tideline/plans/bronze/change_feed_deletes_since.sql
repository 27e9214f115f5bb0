SELECT
    record_id, topic_partition, record_offset, ingest_time, record_ts, value_str,
    _commit_version AS commit_version,
    _commit_timestamp AS commit_timestamp
FROM bronze_changes
WHERE _commit_version >= 11 AND _change_type = 'delete'
