-- The rows of `records` as bronze rows, without a landing time.
SELECT sha256({{record_bytes}}) AS record_id, records.*, {{lossy_text}} AS value_str
FROM records
