SELECT * RENAME (
    _change_type AS change_type,
    _commit_version AS commit_version,
    _commit_timestamp AS commit_timestamp
)
FROM bronze_changes
WHERE _change_type = 'delete'
