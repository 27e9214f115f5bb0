WITH records AS (
    SELECT *
    FROM topic_records AS sent
    WHERE topic = 'profiles' AND record_offset > ALL (
        SELECT max(record_offset) FROM bronze_changes AS landed
        WHERE landed.topic_partition = sent.topic_partition
        GROUP BY topic_partition
    )
),
feed AS (
    SELECT * FROM bronze_changes
    UNION ALL BY NAME
    SELECT *, 'insert' AS _change_type, TIMESTAMPTZ 'infinity' AS _commit_timestamp FROM {{landed}}
),
changes AS {{changes}},
profiles AS (
    SELECT user_id, record_ts AS profile_ts
    FROM changes
    WHERE language = 'en'
    QUALIFY stands AND row_number() OVER (PARTITION BY user_id ORDER BY place DESC) = 1
),
versions AS (
    SELECT user_id, count(*) FILTER (NOT is_deleted) AS version_count
    FROM (
        SELECT user_id, bool_or(_change_type = 'delete') AS is_deleted
        FROM changes
        GROUP BY user_id, sequence
    )
    GROUP BY user_id
),
held AS (SELECT user_id, count(*) AS held_rows FROM {{parsed}} WHERE language <> 'en' GROUP BY ALL)
SELECT user_id, profile_ts, version_count, coalesce(held_rows, 0) AS quarantined_count
FROM versions LEFT JOIN profiles USING (user_id) LEFT JOIN held USING (user_id)
