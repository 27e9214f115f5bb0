WITH paused AS (
    SELECT
        record_key,
        record_ts,
        epoch_us(record_ts)
            - lag(epoch_us(record_ts)) OVER (PARTITION BY record_key ORDER BY record_ts) AS pause
    FROM (SELECT DISTINCT * FROM topic_records)
    WHERE topic = 'profiles' AND record_key IS NOT NULL
),
runs AS (
    SELECT
        *,
        count(*) FILTER (pause > 30 * 60e6) OVER (PARTITION BY record_key ORDER BY record_ts) AS run
    FROM paused
)
SELECT record_key, min(record_ts) AS first_ts, max(record_ts) AS last_ts, count(*) AS record_count
FROM runs
GROUP BY record_key, run
HAVING record_count >= 2
