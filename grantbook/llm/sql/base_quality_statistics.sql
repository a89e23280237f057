WITH windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS sequence
    FROM numbered_words
), counted AS (
    SELECT doc_id, place, count(*) OVER (PARTITION BY doc_id, sequence) > 1 AS is_repeated
    FROM windows
), covered AS (
    SELECT doc_id FROM counted
    QUALIFY bool_or(is_repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING)
), with_lines AS (
    SELECT *, [line FOR line IN string_split(text, chr(10))
               IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM document_words
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM with_lines
LEFT JOIN (SELECT doc_id, count(*) AS n_covered FROM covered GROUP BY doc_id) USING (doc_id)
