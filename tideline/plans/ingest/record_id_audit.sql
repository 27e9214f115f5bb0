SELECT DISTINCT
    record_id,
    ingest_time,
    sha256(record_bytes) AS expected_id,
    record_id = expected_id AS id_matches,
    sha256(
        encode(record_id || '||')
        || record_bytes
        || encode(concat_ws('||', '', value_str, timezone('UTC', ingest_time)))
    ) AS row_hash
FROM (SELECT *, {{record_bytes}} AS record_bytes FROM sink_records)
