WITH past AS (
    WITH feed AS (SELECT * FROM bronze_changes WHERE _commit_version <= 50)
    SELECT * FROM {{live_rows}}
),
present AS (
    WITH feed AS (SELECT * FROM bronze_changes)
    SELECT * FROM {{live_rows}}
)
SELECT
    topic_partition, record_offset, ingest_time,
    CASE
        WHEN present.record_id IS NULL THEN 'insert'
        WHEN past.record_id IS NULL THEN 'delete'
        ELSE 'update'
    END AS action,
    coalesce(past.record_id, present.record_id) AS record_id,
    if(past.record_id IS NULL, present.value_str, past.value_str) AS value_str
FROM past FULL JOIN present USING (topic_partition, record_offset, ingest_time)
WHERE past.record_id IS NULL
    OR present.record_id IS NULL
    OR past.value_str IS DISTINCT FROM present.value_str
