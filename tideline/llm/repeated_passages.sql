WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id,
           coalesce(doc_id, 9223372036854775807) AS owner,
           encode(coalesce(text, '')) AS bytes
    FROM documents
), positions AS (
    SELECT row_id, owner, unnest(range(octet_length(bytes))) AS position,
           unnest(list_transform(range(octet_length(bytes)), lambda i: bytes[i + 1:i + 50])) AS ahead
    FROM texts
), judged AS (
    SELECT *, octet_length(ahead) = 50 AND owner > min(owner) OVER (PARTITION BY ahead) AS repeats
    FROM positions
), covered AS (
    SELECT row_id, position, hex(ahead[1:1]) AS byte,
           bool_or(repeats) OVER (PARTITION BY row_id ORDER BY position ROWS 49 PRECEDING) AS removed
    FROM judged
), totals AS (
    SELECT row_id, count(*) FILTER (removed) AS n_removed,
           count(*) FILTER (removed AND NOT after_removed) AS n_spans,
           string_agg(byte, '' ORDER BY position) FILTER (NOT removed) AS kept
    FROM (SELECT *, lag(removed, 1, false) OVER (PARTITION BY row_id ORDER BY position) AS after_removed
          FROM covered)
    GROUP BY row_id
)
SELECT doc_id, octet_length(bytes) AS n_bytes, coalesce(n_removed, 0) AS n_removed,
       coalesce(n_spans, 0) AS n_spans, sha256(unhex(coalesce(kept, ''))) AS kept_sha256
FROM texts LEFT JOIN totals USING (row_id)
