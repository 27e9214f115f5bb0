-- The commits of `feed` in order, each with the highest sequence of any truncate up to it.
SELECT
    _commit_version AS commit_version,
    row_number() OVER so_far AS step,
    max(
        max({'ts': record_ts, 'commit_ts': _commit_timestamp}) FILTER (_change_type = 'truncate')
    ) OVER so_far AS horizon
FROM feed
GROUP BY _commit_version
WINDOW so_far AS (ORDER BY _commit_version)
