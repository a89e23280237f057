-- Every line of the well-quoted delivered files.
-- Record 0 is the header; blank lines have no number.
-- A token is a field with what ends it. The tokens cover the text only if its quoting is sound.
WITH texts AS (
    SELECT file_id, regexp_replace(file_text, '^\x{FEFF}', '') || chr(13) || chr(10) AS text
    FROM patent_files
),
tokenised AS (
    SELECT file_id, text,
        regexp_extract_all(text, '(?:|"(?:[^"]|"")*"|[^"\t\n][^\t\n]*?)(?:\t|\r?\n)') AS tokens
    FROM texts
),
tokens AS (
    SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM tokenised
    WHERE array_to_string(tokens, '') = text
),
fields AS (
    SELECT file_id, place, regexp_replace(token, '(\t|\r?\n)$', '') AS field,
        count(*) FILTER (WHERE ends_with(token, chr(10))) OVER (
            PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line
    FROM tokens
),
lines AS (
    SELECT file_id, line, list(field) = [''] AS is_blank,
        list(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            ORDER BY place) AS fields
    FROM fields
    GROUP BY file_id, line
)
SELECT file_id, is_blank, fields,
    CASE WHEN NOT is_blank THEN row_number()
        OVER (PARTITION BY file_id, is_blank ORDER BY line) - 1 END
        AS record_no
FROM lines
