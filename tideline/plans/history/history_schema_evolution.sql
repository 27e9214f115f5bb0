WITH feed AS (SELECT * FROM bronze_changes)
SELECT
    user_id, start_ts, start_commit_ts,
    document ->> '$.preferences.theme' AS theme,
    document ->> '$.referrer.user_id' AS referrer_id,
    CASE
        WHEN json_type(document, '$.tags') = 'ARRAY'
            AND list_has_all(['VARCHAR'], json_type(document, '$.tags[*]'))
        THEN coalesce(array_to_string(document ->> '$.tags[*]', ','), '')
    END AS tags,
    _commit_version <= 70 AS backfilled
FROM {{profile_versions}}
