WITH feed AS (SELECT * FROM bronze_changes),
effects AS (
    SELECT 'profiles' AS table_name, commit_version, change_type FROM {{profile_feed}}
    UNION ALL
    SELECT 'profiles_scd2', commit_version, change_type FROM {{history_feed}}
    UNION ALL
    SELECT unnest(['profiles', 'profiles_scd2']), _commit_version, NULL FROM feed
)
SELECT
    table_name,
    commit_version,
    count(*) FILTER (change_type = 'insert') AS inserted,
    count(*) FILTER (change_type = 'update_postimage') AS updated,
    count(*) FILTER (change_type = 'delete') AS deleted,
    sum(inserted - deleted) OVER (PARTITION BY table_name ORDER BY commit_version)::BIGINT
        AS table_rows
FROM effects
GROUP BY table_name, commit_version
