-- The thousand live rows with the latest message times, and how long each took to land.
WITH feed AS (SELECT * FROM bronze_changes)
SELECT
    *,
    epoch_ms(date_trunc('millisecond', ingest_time))
        - epoch_ms(date_trunc('millisecond', record_ts)) AS latency_ms
FROM {{live_rows}}
ORDER BY record_ts DESC, topic_partition DESC, record_offset DESC, ingest_time DESC
LIMIT 1000
