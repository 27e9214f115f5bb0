WITH deletes AS (
    WITH feed AS (SELECT * FROM bronze_changes)
    SELECT * REPLACE ('delete' AS _change_type, TIMESTAMPTZ 'infinity' AS _commit_timestamp)
    FROM {{live_rows}} SEMI JOIN offset_deletes ON record_offset = random_offsets
),
feed AS (
    SELECT *, false AS is_new FROM bronze_changes
    UNION ALL
    SELECT *, true FROM deletes
)
SELECT
    user_id,
    count(*) FILTER (is_new) AS deleted_rows,
    coalesce(last(stands ORDER BY place) FILTER (language = 'en' AND NOT is_new), false)
        AS profile_before,
    coalesce(last(stands ORDER BY place) FILTER (language = 'en'), false) AS profile_after,
    last(_change_type <> 'delete' ORDER BY place) FILTER (NOT is_new) AS open_before,
    last(_change_type <> 'delete' ORDER BY place) AS open_after
FROM {{changes}}
GROUP BY user_id
HAVING deleted_rows > 0
