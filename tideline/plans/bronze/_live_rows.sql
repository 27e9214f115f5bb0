-- The last change of each bronze row in `feed`, unless it is a delete.
SELECT *
FROM feed
WHERE _change_type IN ('insert', 'update_postimage', 'delete')
QUALIFY _change_type <> 'delete' AND row_number() OVER (
    PARTITION BY topic_partition, record_offset, ingest_time
    ORDER BY _commit_version DESC,
        list_position(['insert', 'update_postimage', 'delete'], _change_type) DESC
) = 1
