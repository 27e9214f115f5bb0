WITH fields AS (
    SELECT
        user_id, start_ts, start_commit_ts,
        unnest(
            ['email', 'first_name', 'last_name', 'subscription_level', 'language', 'notifications']
        ) AS field,
        unnest(
            [email, first_name, last_name, subscription_level, language, notifications]
        ) AS new_value
    FROM {{versions}}
)
SELECT user_id, start_ts, start_commit_ts, field, lag(new_value) OVER past AS old_value, new_value
FROM fields
WINDOW past AS (PARTITION BY user_id, field ORDER BY start_ts, start_commit_ts)
QUALIFY row_number() OVER past > 1 AND old_value IS DISTINCT FROM new_value
