WITH feed AS (SELECT * FROM bronze_changes)
SELECT
    row_number() OVER (
        ORDER BY record_ts DESC, topic_partition DESC, record_offset DESC, ingest_time DESC
    ) AS position,
    topic_partition, record_offset, ingest_time, record_id, topic, record_ts, value_str
FROM {{live_rows}}
