WITH delays AS (
    SELECT
        topic,
        topic_partition,
        max(epoch_us(record_ts)) OVER (PARTITION BY topic, topic_partition ORDER BY record_offset)
            - epoch_us(record_ts) AS behind
    FROM (SELECT DISTINCT * FROM topic_records)
)
SELECT
    topic,
    topic_partition,
    count(*) AS record_count,
    count(*) FILTER (behind > 0) AS out_of_order,
    count(*) FILTER (behind > 60e6) AS over_a_minute,
    count(*) FILTER (behind > 3600e6) AS over_an_hour,
    count(*) FILTER (behind > 86400e6) AS over_a_day,
    max(behind) // 1000 AS max_behind_ms
FROM delays
GROUP BY topic, topic_partition
