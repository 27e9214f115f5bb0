WITH feed AS (SELECT * FROM bronze_changes)
SELECT
    user_id, email, first_name, last_name, last_login, registration_date,
    language, notifications, subscription_level,
    topic_partition, record_offset, record_ts, ingest_time
FROM {{changes}}
WHERE language = 'en'
QUALIFY stands AND row_number() OVER (PARTITION BY user_id ORDER BY place DESC) = 1
