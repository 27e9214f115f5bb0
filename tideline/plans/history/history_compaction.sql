WITH marked AS (
    SELECT
        *,
        to_json([
            email, first_name, last_name, registration_date::VARCHAR, subscription_level,
            language, notifications
        ])::VARCHAR AS tracked,
        lag(end_at) OVER past = start_at AND lag(tracked) OVER past = tracked AS continues
    FROM {{versions}}
    WINDOW past AS (PARTITION BY user_id ORDER BY start_at)
),
runs AS (
    SELECT
        *,
        count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY user_id ORDER BY start_at) AS run
    FROM marked
)
SELECT
    user_id,
    first(start_ts ORDER BY start_at) AS start_ts,
    first(start_commit_ts ORDER BY start_at) AS start_commit_ts,
    last(end_ts ORDER BY start_at) AS end_ts,
    last(end_commit_ts ORDER BY start_at) AS end_commit_ts,
    count(*) AS merged_versions,
    max(last_login) AS last_login,
    email, language, subscription_level
FROM runs
GROUP BY user_id, run, email, language, subscription_level
