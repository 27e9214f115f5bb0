-- The rows of `feed` that set or delete a profile. `stands` marks those that leave one if last.
SELECT
    *,
    _change_type <> 'delete' AND NOT EXISTS (
        SELECT 1
        FROM feed AS marker
        WHERE marker._change_type = 'truncate'
            AND {'ts': marker.record_ts, 'commit_ts': marker._commit_timestamp} >= sequence
    ) AS stands
FROM {{parsed}}
WHERE _change_type IN ('insert', 'update_postimage', 'delete') AND user_id IS NOT NULL
