WITH feed AS (
    SELECT DISTINCT topic_partition, record_offset, try(decode(record_value)) AS value_str
    FROM topic_records
    WHERE topic = 'profiles'
),
members AS (
    SELECT
        *,
        unnest([
            'email', 'first_name', 'last_login', 'last_name', 'preferences', 'preferences.language',
            'preferences.notifications', 'registration_date', 'subscription_level', 'user_id'
        ]) AS name
    FROM {{documents}}
),
judged AS (
    SELECT
        *,
        json_type(document, '$.' || name) AS found,
        document ->> ('$.' || name) AS text,
        CASE
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN name LIKE 'preferences.%'
                AND json_type(document, '$.preferences') IS DISTINCT FROM 'OBJECT' THEN NULL
            WHEN found IS NULL THEN 'missing:' || name
            WHEN found <> if(name = 'preferences', 'OBJECT', 'VARCHAR') THEN 'type:' || name
            WHEN NOT CASE name
                WHEN 'email' THEN regexp_full_match(text, '[^@\s\v]+@[^@\s\v]+')
                WHEN 'registration_date' THEN try_cast(text AS DATE) IS NOT NULL
                    AND regexp_full_match(text, '\d{4}-\d\d-\d\d')
                WHEN 'last_login' THEN try_cast(text[:10] AS DATE) IS NOT NULL
                    AND regexp_full_match(
                        text,
                        '\d{4}-\d\d-\d\d[Tt]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?'
                        || '([Zz]|[+-]([01]\d|2[0-3]):[0-5]\d)'
                    )
            END THEN 'format:' || name
        END AS reason
    FROM members
)
SELECT
    topic_partition,
    record_offset,
    count(reason) = 0 AS valid,
    coalesce(string_agg(DISTINCT reason, ',' ORDER BY reason), '') AS reasons
FROM judged
GROUP BY topic_partition, record_offset
