SELECT
    topic, topic_partition, record_offset, value_str, timestamp_type, record_ts, ingest_time,
    latency_ms
FROM {{newest_rows}}
