WITH feed AS (SELECT * FROM bronze_changes),
changes AS {{changes}},
narrow AS (
    SELECT *
    FROM changes
    WHERE language = 'en'
    QUALIFY stands AND row_number() OVER (PARTITION BY user_id ORDER BY place DESC) = 1
),
wide AS (
    SELECT *
    FROM changes
    WHERE regexp_matches(trim(language, ' '), '^[eE][nN]($|[-_])')
    QUALIFY stands AND row_number() OVER (PARTITION BY user_id ORDER BY place DESC) = 1
)
SELECT
    user_id,
    CASE
        WHEN narrow.user_id IS NULL THEN 'insert'
        WHEN wide.user_id IS NULL THEN 'delete'
        ELSE 'update'
    END AS action,
    narrow.record_offset AS old_offset,
    wide.record_offset AS new_offset,
    wide.language
FROM narrow FULL JOIN wide USING (user_id)
WHERE narrow.place IS DISTINCT FROM wide.place
