-- The rows of `feed` with the typed members of their payloads, and their place among changes.
SELECT
    *,
    coalesce(json_type(document) = 'OBJECT', false) AS parsed,
    document ->> '$.user_id' AS user_id,
    document ->> '$.email' AS email,
    document ->> '$.first_name' AS first_name,
    document ->> '$.last_name' AS last_name,
    document ->> '$.last_login' AS login_text,
    document ->> '$.registration_date' AS registration_text,
    CASE
        WHEN regexp_full_match(
            login_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'
        )
        THEN try_cast(regexp_replace(login_text, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ)
    END AS last_login,
    CASE
        WHEN regexp_full_match(registration_text, '\d{4}-\d\d-\d\d')
        THEN try_cast(registration_text AS DATE)
    END AS registration_date,
    document ->> '$.preferences.language' AS language,
    document ->> '$.preferences.notifications' AS notifications,
    document ->> '$.subscription_level' AS subscription_level,
    {'ts': record_ts, 'commit_ts': _commit_timestamp} AS sequence,
    {
        'sequence': sequence,
        'type': list_position(['insert', 'update_postimage', 'delete'], _change_type),
        'partition': topic_partition,
        'offset': record_offset,
        'landed': ingest_time,
        'version': _commit_version
    } AS place
FROM {{documents}}
