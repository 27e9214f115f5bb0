SELECT
    row_number() OVER (ORDER BY source.record_ts DESC NULLS LAST, user_id) AS position,
    user_id, email, subscription_level, preferences.language, preferences.notifications,
    source.record_ts, source.record_offset,
    count(*) OVER () AS profile_count
FROM stored_profiles
