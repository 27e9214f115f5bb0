-- Rebuilds the history at every commit of `feed`, and compares neighbouring commits.
WITH counting AS (
    SELECT step, user_id, sequence, place, _change_type, email, subscription_level, record_offset
    FROM {{commit_steps}} JOIN {{changes}} ON _commit_version <= commit_version
    QUALIFY row_number() OVER (PARTITION BY step, user_id, sequence ORDER BY place DESC) = 1
),
states AS (
    SELECT
        *,
        lead(sequence) OVER (PARTITION BY step, user_id ORDER BY sequence) AS ending,
        {'user': user_id, 'start': sequence} AS row_key,
        {'place': place, 'ending': ending} AS content
    FROM counting
    QUALIFY _change_type <> 'delete'
)
SELECT * FROM {{differences}}
