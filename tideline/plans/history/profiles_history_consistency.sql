SELECT
    user_id,
    count(version.user_id) AS open_versions,
    CASE
        WHEN count(profile.user_id) = 0 THEN if(bool_or(language = 'en'), 'missing', 'filtered')
        WHEN open_versions = 0 THEN 'orphan'
        WHEN bool_or(
            version.source.topic_partition = profile.source.topic_partition
            AND version.source.record_offset = profile.source.record_offset
        ) THEN 'match'
        WHEN bool_or(language = 'en') THEN 'outdated'
        ELSE 'language_changed'
    END AS status
FROM stored_profiles AS profile
FULL JOIN (SELECT * FROM {{versions}} WHERE end_ts IS NULL) AS version USING (user_id)
GROUP BY user_id
