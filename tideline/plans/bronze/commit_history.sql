SELECT *, (sum(inserted - deleted) OVER (ORDER BY commit_version))::BIGINT AS table_rows
FROM (
    SELECT
        _commit_version AS commit_version,
        max(_commit_timestamp) AS commit_timestamp,
        CASE
            WHEN bool_and(_change_type = 'insert') THEN 'WRITE'
            WHEN bool_and(_change_type = 'delete') THEN 'DELETE'
            WHEN bool_and(_change_type IN ('update_preimage', 'update_postimage')) THEN 'UPDATE'
            WHEN bool_and(_change_type = 'truncate') THEN 'TRUNCATE'
            ELSE 'MERGE'
        END AS operation,
        count(*) FILTER (_change_type = 'insert') AS inserted,
        count(*) FILTER (_change_type = 'delete') AS deleted,
        count(*) FILTER (_change_type = 'update_postimage') AS updated
    FROM bronze_changes
    GROUP BY _commit_version
)
