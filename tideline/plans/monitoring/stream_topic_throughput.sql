SELECT
    topic,
    topic_partition,
    timezone('UTC', date_trunc('hour', timezone('UTC', record_ts))) AS hour_start,
    count(*) AS deliveries,
    count(*) FILTER (record_value IS NULL) AS tombstones,
    coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes,
    coalesce(max(octet_length(record_value)), 0) AS max_value_bytes
FROM topic_records
GROUP BY ALL
