WITH records AS (SELECT * FROM topic_records WHERE topic = 'profiles')
SELECT topic, topic_partition, record_offset, origin, record_id, record_ts
FROM (
    SELECT *, 'sink' AS origin FROM sink_records
    UNION ALL BY NAME
    SELECT *, 'topic' AS origin FROM {{landed}}
)
QUALIFY row_number() OVER (
    PARTITION BY topic, topic_partition, record_offset ORDER BY origin, ingest_time, record_id
) = 1
