WITH windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS sequence
    FROM numbered_words
), ranked AS (
    SELECT doc_id, place, word, place + 19 <= n_words
           AND row_number() OVER (PARTITION BY sequence ORDER BY doc_id, place) > 1 AS is_later
    FROM windows
), judged AS (
    SELECT *, bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM ranked
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
