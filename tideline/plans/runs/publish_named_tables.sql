WITH feed AS (SELECT * FROM bronze_changes),
published AS (
    SELECT 'profiles_sink' AS table_name, topic_partition, record_offset, record_ts
    FROM feed
    QUALIFY bool_and(_change_type = 'insert') OVER (PARTITION BY _commit_version)
    UNION ALL
    SELECT 'profiles', topic_partition, record_offset, record_ts
    FROM {{changes}}
    WHERE language = 'en'
    QUALIFY stands AND row_number() OVER (PARTITION BY user_id ORDER BY place DESC) = 1
    UNION ALL
    SELECT 'profiles_scd2', topic_partition, record_offset, record_ts FROM {{profile_versions}}
)
SELECT
    table_name,
    topic_partition,
    count(*) AS row_count,
    count(DISTINCT record_offset) AS offset_count,
    max(record_ts) AS newest_ts
FROM published
GROUP BY table_name, topic_partition
