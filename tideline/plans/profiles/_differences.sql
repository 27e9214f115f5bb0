-- The rows of `states` whose `content` the same `row_key` doesn't have in a neighbouring step.
SELECT * EXCLUDE (horizon)
FROM (
    SELECT own.*, if(other.step IS NULL, 'insert', 'update_postimage') AS change_type
    FROM states AS own
    LEFT JOIN states AS other ON other.row_key = own.row_key AND other.step = own.step - 1
    WHERE own.content IS DISTINCT FROM other.content
    UNION ALL
    SELECT own.* REPLACE (own.step + 1 AS step), if(other.step IS NULL, 'delete', 'update_preimage')
    FROM states AS own
    LEFT JOIN states AS other ON other.row_key = own.row_key AND other.step = own.step + 1
    WHERE own.content IS DISTINCT FROM other.content
)
JOIN {{commit_steps}} USING (step)
