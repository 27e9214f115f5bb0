-- Rebuilds the current profiles at every commit of `feed`, and compares neighbouring commits.
WITH states AS (
    SELECT
        step, user_id AS row_key, place AS content,
        user_id, email, subscription_level, record_offset, record_ts
    FROM {{commit_steps}} JOIN {{changes}} ON _commit_version <= commit_version
    WHERE language = 'en'
    QUALIFY row_number() OVER (PARTITION BY step, user_id ORDER BY place DESC) = 1
        AND _change_type <> 'delete'
        AND (horizon IS NULL OR sequence > horizon)
)
SELECT * FROM {{differences}}
