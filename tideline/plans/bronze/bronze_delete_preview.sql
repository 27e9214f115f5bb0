WITH feed AS (SELECT * FROM bronze_changes)
SELECT * EXCLUDE (_change_type, _commit_version, _commit_timestamp)
FROM {{live_rows}} SEMI JOIN offset_deletes ON record_offset = random_offsets
