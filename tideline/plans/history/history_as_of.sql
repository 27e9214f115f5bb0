SELECT
    user_id, email, first_name, last_name, last_login, registration_date,
    language, notifications, subscription_level, start_ts
FROM {{versions}}
WHERE start_ts <= TIMESTAMPTZ '2025-01-31 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY start_at DESC) = 1
    AND (end_ts IS NULL OR end_ts > TIMESTAMPTZ '2025-01-31 00:00:00+00')
