WITH days AS (
    SELECT DISTINCT
        timezone('UTC', start_commit_ts)::DATE AS day,
        timezone('UTC', day::TIMESTAMP) AS midnight
    FROM stored_history
),
valid AS (
    SELECT day, subscription_level
    FROM days JOIN {{versions}} ON start_ts <= midnight
    QUALIFY row_number() OVER (PARTITION BY day, user_id ORDER BY start_at DESC) = 1
        AND (end_ts IS NULL OR end_ts > midnight)
)
SELECT day, subscription_level, count(*) AS user_count
FROM valid
GROUP BY day, subscription_level
