WITH records AS (SELECT * FROM topic_records WHERE topic = 'profiles')
SELECT record_id, count(*) AS copies, sum(is_new)::BIGINT AS added
FROM (
    SELECT record_id, 0 AS is_new FROM sink_records
    UNION ALL
    SELECT record_id, 1 FROM {{landed}}
)
GROUP BY record_id
