SELECT count(*) AS row_count, avg(latency_ms) AS avg_latency_ms
FROM {{newest_rows}}
