WITH feed AS (SELECT * FROM bronze_changes)
SELECT
    topic, topic_partition, record_offset, record_ts, timestamp_type, ingest_time,
    user_id, email, first_name, last_name, last_login, registration_date,
    language, notifications, subscription_level,
    _change_type AS profiles_cdf_change_type,
    _commit_version AS profiles_cdf_commit_version,
    _commit_timestamp AS profiles_cdf_commit_timestamp
FROM {{parsed}}
WHERE language <> 'en'
