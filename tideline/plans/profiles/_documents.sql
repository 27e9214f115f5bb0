-- The rows of `feed` with `document`: value_str if it is JSON in which no object repeats a name.
WITH texts AS MATERIALIZED (SELECT DISTINCT value_str FROM feed WHERE json_valid(value_str)),
sound AS (
    SELECT value_str, value_str::JSON AS document
    FROM texts, json_tree(value_str) AS node
    GROUP BY value_str
    HAVING count(*) = count(DISTINCT (node.parent, node.key))
)
SELECT feed.*, document
FROM feed LEFT JOIN sound USING (value_str)
