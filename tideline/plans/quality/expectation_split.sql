SELECT user_id, start_ts, start_commit_ts, failed = '' AS kept, failed
FROM (
    SELECT
        *,
        concat_ws(
            ',',
            if(preferences.notifications IN ('email', 'sms', 'push'), NULL, 'known_channel'),
            if(subscription_level IN ('Free', 'Basic', 'Premium'), NULL, 'known_level'),
            if(preferences.language = 'en', NULL, 'valid_language')
        ) AS failed
    FROM stored_history
)
