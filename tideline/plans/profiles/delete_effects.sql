WITH feed AS (
    SELECT DISTINCT *
    FROM bronze_changes
    WHERE _change_type IN ('insert', 'update_postimage', 'delete')
),
parsed AS {{parsed}}
SELECT
    topic_partition, record_offset, ingest_time,
    _commit_version AS commit_version,
    user_id,
    CASE
        WHEN user_id IS NULL THEN 'unusable'
        WHEN language IS NULL THEN 'no_language'
        WHEN language <> 'en' THEN 'quarantined'
        WHEN EXISTS (
            SELECT 1
            FROM parsed AS other
            WHERE other.user_id = own.user_id
                AND other.language = 'en'
                AND other.record_ts > own.record_ts
                AND other._commit_version <= own._commit_version
        ) THEN 'stale'
        ELSE 'effective'
    END AS effect
FROM parsed AS own
WHERE _change_type = 'delete'
