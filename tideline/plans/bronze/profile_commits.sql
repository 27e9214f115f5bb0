SELECT change_type, commit_version, commit_timestamp, count(*) AS rcrd_cnt
FROM (SELECT COLUMNS('^_(.*)') AS '\1' FROM bronze_changes)
GROUP BY change_type, commit_version, commit_timestamp
