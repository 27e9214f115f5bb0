WITH counting AS (
    SELECT *
    FROM bronze_changes
    WHERE _change_type IN ('insert', 'update_postimage', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY topic_partition, record_offset, ingest_time, _commit_version
        ORDER BY list_position(['insert', 'update_postimage', 'delete'], _change_type) DESC
    ) = 1
)
SELECT
    topic_partition, record_offset, ingest_time,
    _commit_version AS from_version,
    lead(_commit_version) OVER lifetime AS to_version,
    lead(_change_type) OVER lifetime AS closed_by,
    record_id, value_str
FROM counting
WINDOW lifetime AS (
    PARTITION BY topic_partition, record_offset, ingest_time ORDER BY _commit_version
)
QUALIFY _change_type <> 'delete'
