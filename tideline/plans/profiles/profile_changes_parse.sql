WITH feed AS (SELECT * FROM bronze_changes)
SELECT
    parsed, user_id, email, first_name, last_name, last_login, registration_date,
    language, notifications, subscription_level,
    topic, topic_partition, record_offset, record_ts, timestamp_type, ingest_time,
    _change_type AS change_type,
    _commit_version AS commit_version,
    _commit_timestamp AS commit_timestamp
FROM {{parsed}}
