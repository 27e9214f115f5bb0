WITH feed AS (SELECT * FROM bronze_changes)
SELECT
    commit_version, change_type, user_id,
    sequence.ts AS start_ts, sequence.commit_ts AS start_commit_ts,
    ending.ts AS end_ts, ending.commit_ts AS end_commit_ts,
    email, subscription_level, record_offset
FROM {{history_feed}}
