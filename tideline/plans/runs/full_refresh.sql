WITH records AS (SELECT * FROM topic_records WHERE topic = 'profiles'),
feed AS {{first_copies}},
profiles AS (
    SELECT record_id, document ->> '$.user_id' AS user_id
    FROM {{documents}}
    WHERE user_id IS NOT NULL AND (document ->> '$.preferences.language') = 'en'
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY (record_ts, topic_partition, record_offset, ingest_time, record_id) DESC
    ) = 1
),
sink AS (
    SELECT record_id FROM sink_records
    UNION ALL SELECT record_id FROM feed
    UNION ALL SELECT record_id FROM {{landed}}
)
SELECT
    record_id,
    count(*) AS sink_copies,
    record_id IN (SELECT record_id FROM feed) AS in_bronze,
    record_id IN (SELECT record_id FROM profiles) AS is_profile
FROM sink
GROUP BY record_id
