SELECT start_commit_ts, count(*) AS rcrd_cnt
FROM stored_history
GROUP BY start_commit_ts
