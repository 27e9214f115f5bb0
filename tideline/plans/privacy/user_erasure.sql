WITH feed AS (
    SELECT record_key, value_str, 'feed' AS origin FROM bronze_changes
    UNION ALL
    SELECT record_key, value_str, 'sink' FROM sink_records
),
owners AS (
    SELECT
        origin,
        unnest(list_distinct([try(decode(record_key)), document ->> '$.user_id'])) AS user_id
    FROM {{documents}}
    UNION ALL SELECT 'profile', user_id FROM stored_profiles
    UNION ALL SELECT 'history', user_id FROM stored_history
),
requested AS (
    SELECT user_id, min(requested_at) AS first_requested_at
    FROM erasure_requests
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT
    user_id,
    first_requested_at,
    count(*) FILTER (origin = 'feed') AS feed_rows,
    count(*) FILTER (origin = 'sink') AS sink_rows,
    count(*) FILTER (origin = 'profile') AS profile_rows,
    count(*) FILTER (origin = 'history') AS history_rows
FROM requested LEFT JOIN owners USING (user_id)
GROUP BY user_id, first_requested_at
