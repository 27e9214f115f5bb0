-- The distinct versions with their periods as comparable pairs; a null commit time is lowest.
SELECT DISTINCT
    *,
    preferences.language,
    preferences.notifications,
    {'ts': start_ts, 'commit_ts': start_commit_ts} AS start_at,
    CASE
        WHEN end_ts IS NOT NULL
            THEN {'ts': end_ts, 'commit_ts': coalesce(end_commit_ts, '-infinity')}
    END AS end_at
FROM stored_history
