WITH purged AS (
    SELECT topic_partition, record_offset
    FROM bronze_changes
    GROUP BY ALL
    HAVING max(_commit_version) FILTER (_change_type = 'delete')
        >= coalesce(max(_commit_version) FILTER (_change_type = 'insert'), min(_commit_version))
)
SELECT
    topic_partition, record_offset, record_id, record_ts, ingest_time,
    count(*) OVER (PARTITION BY topic_partition, record_offset) AS copies
FROM sink_records ANTI JOIN purged USING (topic_partition, record_offset)
QUALIFY row_number() OVER (
    PARTITION BY topic_partition, record_offset ORDER BY ingest_time, record_id
) = 1
