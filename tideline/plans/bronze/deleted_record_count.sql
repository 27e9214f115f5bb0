SELECT count(*) AS cnt
FROM bronze_changes
WHERE _change_type = 'delete'
