WITH feed AS (SELECT * FROM bronze_changes)
SELECT *, CASE WHEN deleted THEN (SELECT max(_commit_version) + 1 FROM feed) END AS commit_version
FROM (
    SELECT
        topic_partition, record_offset, ingest_time, record_id, record_ts,
        EXISTS (SELECT 1 FROM offset_deletes WHERE random_offsets = record_offset) AS deleted
    FROM {{live_rows}}
)
