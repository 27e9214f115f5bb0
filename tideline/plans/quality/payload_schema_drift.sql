WITH feed AS (
    SELECT row_number() OVER () AS row_id, value_str, _commit_version
    FROM bronze_changes
    WHERE _change_type = 'insert'
),
objects AS (SELECT * FROM {{documents}} WHERE json_type(document) = 'OBJECT'),
parents AS (
    SELECT row_id, _commit_version, member.key AS name, member.type, member.value
    FROM objects, json_each(document) AS member
),
members AS (
    SELECT row_id, _commit_version, name AS path, type FROM parents
    UNION ALL
    SELECT row_id, _commit_version, name || '.' || child.key, child.type
    FROM (SELECT * FROM parents WHERE type = 'OBJECT') AS parent, json_each(parent.value) AS child
)
SELECT
    path,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(type)
        ELSE 'number'
    END AS json_type,
    (path = 'preferences' AND json_type = 'object') OR (json_type = 'string' AND path IN (
        'user_id', 'email', 'first_name', 'last_name', 'last_login', 'registration_date',
        'subscription_level', 'preferences.language', 'preferences.notifications'
    )) AS declared,
    count(DISTINCT row_id) AS row_count,
    min(_commit_version) AS first_version,
    max(_commit_version) AS last_version
FROM members
GROUP BY ALL
