WITH inserts AS (SELECT * FROM bronze_changes WHERE _change_type = 'insert'),
ranges AS (
    SELECT topic_partition, min(record_offset) AS low, max(record_offset) AS high
    FROM inserts
    GROUP BY topic_partition
)
SELECT sink_records.*, (SELECT max(_commit_version) + 1 FROM bronze_changes) AS commit_version
FROM sink_records
JOIN ranges USING (topic_partition)
ANTI JOIN inserts USING (topic_partition, record_offset)
WHERE record_offset BETWEEN low AND high
QUALIFY row_number() OVER (
    PARTITION BY topic_partition, record_offset ORDER BY ingest_time, record_id
) = 1
