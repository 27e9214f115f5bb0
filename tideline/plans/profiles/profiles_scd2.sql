WITH feed AS (SELECT * FROM bronze_changes)
SELECT
    user_id, email, first_name, last_name, last_login, registration_date,
    language, notifications, subscription_level, topic_partition, record_offset,
    start_ts, start_commit_ts, end_ts, end_commit_ts
FROM {{profile_versions}}
