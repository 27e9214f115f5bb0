WITH RECURSIVE texts AS (
    SELECT row_number() OVER () AS row_id, doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT row_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 1) + 1), lambda i: array_to_string(words[i:i + 3], ' '))) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT row_id, count(*) AS size FROM shingles GROUP BY row_id
), links AS (
    SELECT a, b
    FROM (SELECT x.row_id AS a, y.row_id AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.row_id = a JOIN sizes y ON y.row_id = b
    WHERE 100 * shared >= 85 * (x.size + y.size - shared)
), reachable AS (
    SELECT row_id, row_id AS other FROM texts
    UNION
    SELECT row_id, b FROM reachable JOIN links ON a = other
)
SELECT own.doc_id, coalesce(size, 0) AS n_shingles, min(reached.doc_id) AS component_id
FROM texts own
JOIN reachable USING (row_id)
JOIN texts reached ON reached.row_id = other
LEFT JOIN sizes ON sizes.row_id = own.row_id
GROUP BY own.row_id, own.doc_id, size
