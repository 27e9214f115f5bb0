-- The history that the changes in `feed` give.
WITH counting AS (
    SELECT *
    FROM {{changes}}
    QUALIFY row_number() OVER (PARTITION BY user_id, sequence ORDER BY place DESC) = 1
)
SELECT
    *,
    record_ts AS start_ts,
    _commit_timestamp AS start_commit_ts,
    lead(record_ts) OVER versions AS end_ts,
    lead(_commit_timestamp) OVER versions AS end_commit_ts
FROM counting
WINDOW versions AS (PARTITION BY user_id ORDER BY sequence)
QUALIFY _change_type <> 'delete'
