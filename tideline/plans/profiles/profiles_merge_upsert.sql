WITH feed AS (SELECT * FROM bronze_changes),
last AS (
    SELECT *
    FROM {{changes}}
    WHERE language = 'en'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY place DESC) = 1
),
applied AS (
    SELECT last.*, stored.user_id IS NOT NULL AS was_stored
    FROM last LEFT JOIN stored_profiles AS stored USING (user_id)
    WHERE (stored.source.record_ts > last.record_ts) IS NOT TRUE
)
SELECT
    user_id, if(was_stored, 'updated', 'inserted') AS action,
    email, subscription_level, notifications, record_offset, record_ts
FROM applied
WHERE _change_type <> 'delete'
UNION ALL
SELECT user_id, 'deleted', NULL, NULL, NULL, NULL, NULL
FROM applied
WHERE _change_type = 'delete' AND was_stored
UNION ALL
SELECT
    user_id, 'kept',
    email, subscription_level, preferences.notifications, source.record_offset, source.record_ts
FROM stored_profiles ANTI JOIN applied USING (user_id)
