WITH feed AS (SELECT * FROM bronze_changes),
present AS (
    SELECT topic_partition, record_offset, list(coalesce('=' || value_str, 'null')) AS texts
    FROM {{live_rows}}
    GROUP BY ALL
),
reloaded AS (
    SELECT topic_partition, record_offset, list(coalesce('=' || value_str, 'null')) AS texts
    FROM {{first_copies}}
    GROUP BY ALL
),
deleted AS (
    SELECT DISTINCT topic_partition, record_offset, true AS was_deleted
    FROM feed
    WHERE _change_type = 'delete'
)
SELECT
    topic_partition,
    record_offset,
    CASE
        WHEN reloaded.texts IS NULL THEN 'lost'
        WHEN present.texts IS NULL THEN if(was_deleted, 'resurrected', 'added')
        WHEN NOT list_has_all(reloaded.texts, present.texts) THEN 'reverted'
        WHEN len(present.texts) <> len(reloaded.texts) THEN 'copies_changed'
    END AS effect,
    coalesce(len(present.texts), 0) AS rows_now,
    coalesce(len(reloaded.texts), 0) AS rows_after
FROM present
FULL JOIN reloaded USING (topic_partition, record_offset)
LEFT JOIN deleted USING (topic_partition, record_offset)
WHERE effect IS NOT NULL
