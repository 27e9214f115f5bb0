WITH feed AS (
    SELECT * FROM bronze_changes WHERE _change_type IN ('insert', 'update_postimage', 'delete')
)
SELECT
    topic_partition, record_offset, ingest_time,
    _change_type AS change_type,
    _commit_version AS commit_version,
    value_str,
    CASE
        WHEN value_str IS NULL THEN 'null_value'
        WHEN document IS NULL THEN 'malformed'
        WHEN NOT parsed THEN 'not_object'
        WHEN user_id IS NULL THEN 'no_user_id'
        WHEN login_text IS NOT NULL AND last_login IS NULL
            OR registration_text IS NOT NULL AND registration_date IS NULL
            OR json_type(document, '$.preferences') NOT IN ('OBJECT', 'NULL') THEN 'bad_cast'
    END AS reason,
    reason <> 'bad_cast' AS skipped
FROM {{parsed}}
WHERE reason IS NOT NULL
