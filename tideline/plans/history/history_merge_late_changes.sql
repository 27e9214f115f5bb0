WITH feed AS (SELECT * FROM bronze_changes),
stored AS {{versions}},
counting AS (
    SELECT change.*
    FROM {{changes}} AS change
    ANTI JOIN stored ON stored.user_id = change.user_id AND stored.start_at = change.sequence
    QUALIFY row_number() OVER (PARTITION BY user_id, sequence ORDER BY place DESC) = 1
),
sequences AS (
    SELECT user_id, sequence FROM counting
    UNION SELECT user_id, start_at FROM stored
    UNION SELECT user_id, end_at FROM stored WHERE end_at IS NOT NULL
),
merged AS (
    SELECT
        user_id,
        start_at,
        least(end_at, (
            SELECT min(sequence) FROM counting
            WHERE counting.user_id = stored.user_id AND sequence > start_at
        )) AS end_at,
        'stored' AS origin,
        source.record_offset
    FROM stored
    UNION ALL
    SELECT
        user_id,
        sequence,
        (
            SELECT min(later.sequence) FROM sequences AS later
            WHERE later.user_id = counting.user_id AND later.sequence > counting.sequence
        ),
        'feed',
        record_offset
    FROM counting
    WHERE _change_type <> 'delete'
)
SELECT
    user_id,
    start_at.ts AS start_ts,
    start_at.commit_ts AS start_commit_ts,
    end_at.ts AS end_ts,
    nullif(end_at.commit_ts, '-infinity') AS end_commit_ts,
    origin,
    record_offset
FROM merged
