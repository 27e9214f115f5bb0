WITH bronze AS {{since_replay_start}},
listed (name) AS (
    VALUES ('profiles'), ('hello-world'), ('__broker.connect.status'), ('__broker.connect.logs')
)
SELECT
    name AS topic,
    translate(name, '-.', '__') || '_bronze' AS bronze_table,
    translate(name, '-.', '__') || '_sink' AS sink_table,
    (SELECT count(*) FROM bronze b WHERE b.topic = name) AS bronze_rows,
    (SELECT count(*) FROM bronze b WHERE b.topic = name)
        + (SELECT count(*) FROM topic_records t WHERE t.topic = name) AS sink_rows,
    (
        SELECT count(DISTINCT (topic_partition, record_offset))
        FROM topic_records t WHERE t.topic = name
    ) AS sink_record_count,
    (
        SELECT coalesce(sum(octet_length(record_value)), 0)::BIGINT
        FROM bronze b WHERE b.topic = name
    ) AS bronze_bytes
FROM listed
