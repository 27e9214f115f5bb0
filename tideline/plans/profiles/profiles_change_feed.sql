WITH feed AS (SELECT * FROM bronze_changes)
SELECT commit_version, user_id, change_type, email, subscription_level, record_offset, record_ts
FROM {{profile_feed}}
