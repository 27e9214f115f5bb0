WITH copies AS (
    SELECT user_id, start_ts, start_commit_ts, count(*) AS copies
    FROM stored_history
    GROUP BY ALL
),
linked AS (
    SELECT *, lead(start_at) OVER (PARTITION BY user_id ORDER BY start_at) AS next_at
    FROM {{versions}} JOIN copies USING (user_id, start_ts, start_commit_ts)
)
SELECT *
FROM (
    SELECT
        user_id, start_ts, start_commit_ts,
        unnest([
            CASE WHEN copies > 1 THEN 'repeated' END,
            CASE WHEN end_at <= start_at THEN 'inverted' END,
            CASE WHEN next_at IS NOT NULL AND (end_at > next_at) IS NOT FALSE THEN 'overlap' END,
            CASE WHEN end_at < next_at THEN 'gap' END
        ]) AS finding,
        next_at.ts AS next_start_ts
    FROM linked
)
WHERE finding IS NOT NULL
