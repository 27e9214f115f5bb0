WITH RECURSIVE uses AS (
    SELECT DISTINCT
        user_id,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS address
    FROM stored_history
    WHERE contains(address, '@') AND NOT ends_with(address, '.invalid')
),
reachable (user_id, other) AS (
    SELECT DISTINCT user_id, user_id FROM stored_history
    UNION
    SELECT reachable.user_id, far.user_id
    FROM reachable
    JOIN uses AS near ON near.user_id = reachable.other
    JOIN uses AS far ON far.address = near.address
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY user_id
