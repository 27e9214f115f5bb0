WITH feed AS (SELECT * FROM bronze_changes),
sightings AS (
    SELECT *, 'topic' AS layer FROM topic_records WHERE topic = 'profiles'
    UNION ALL BY NAME
    SELECT *, 'bronze' AS layer FROM {{live_rows}}
    UNION ALL BY NAME
    SELECT *, 'sink' AS layer FROM sink_records
)
SELECT *, count(*) AS record_count
FROM (
    SELECT
        timezone('UTC', min(record_ts))::DATE AS record_day,
        bool_or(layer = 'topic') AS in_topic,
        bool_or(layer = 'bronze') AS in_bronze,
        bool_or(layer = 'sink') AS in_sink
    FROM sightings
    GROUP BY topic_partition, record_offset
)
GROUP BY ALL
