SELECT * EXCLUDE (_change_type, _commit_version, _commit_timestamp)
FROM bronze_changes
QUALIFY bool_and(_change_type = 'insert') OVER (PARTITION BY _commit_version)
