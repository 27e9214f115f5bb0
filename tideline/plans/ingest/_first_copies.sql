-- The earliest copy of each id in the sink.
SELECT *
FROM sink_records
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingest_time) = 1
