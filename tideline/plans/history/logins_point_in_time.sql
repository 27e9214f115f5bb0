WITH logins AS (
    SELECT DISTINCT topic_partition, record_offset, {{lossy_text}} AS user_id, record_ts AS login_ts
    FROM (SELECT * REPLACE (record_key AS record_value) FROM topic_records)
    WHERE topic = 'logins'
),
matches AS (
    SELECT topic_partition, record_offset, start_ts, start_commit_ts, subscription_level, language
    FROM logins JOIN {{versions}} USING (user_id)
    WHERE start_ts <= login_ts
    QUALIFY (end_ts IS NULL OR end_ts > login_ts) AND row_number() OVER (
        PARTITION BY topic_partition, record_offset ORDER BY start_at DESC
    ) = 1
)
SELECT *
FROM logins LEFT JOIN matches USING (topic_partition, record_offset)
