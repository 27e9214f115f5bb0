WITH feed AS (SELECT DISTINCT * FROM bronze_changes WHERE _change_type = 'insert')
SELECT
    topic_partition, record_offset, ingest_time,
    _commit_version AS commit_version,
    user_id, record_ts,
    max(record_ts) OVER (
        PARTITION BY user_id
        ORDER BY _commit_version RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_seen_ts,
    (epoch_us(newest_seen_ts) - epoch_us(record_ts)) // 1000 AS late_ms
FROM {{changes}}
QUALIFY record_ts < newest_seen_ts
