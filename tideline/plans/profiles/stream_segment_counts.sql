WITH feed AS (SELECT * FROM bronze_changes),
profiles AS (
    SELECT *
    FROM {{changes}}
    WHERE language = 'en'
    QUALIFY stands AND row_number() OVER (PARTITION BY user_id ORDER BY place DESC) = 1
)
SELECT subscription_level, notifications, count(*) AS profile_count
FROM profiles
GROUP BY subscription_level, notifications
