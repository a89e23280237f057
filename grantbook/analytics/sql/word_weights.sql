-- Each patent's positive TF-IDF weights, scaled to length 1.
WITH counts AS (
    SELECT patent_id, year, word, count(*) AS f, count(*) OVER (PARTITION BY word) AS d
    FROM (
        SELECT patent_id, year, unnest(regexp_extract_all(
            translate(concat(patent_title, ' ', patent_abstract),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[\p{L}\p{Nd}]+')) AS word
        FROM patent_texts
    )
    GROUP BY patent_id, year, word
),
weighted AS (
    SELECT *, f * ln((SELECT count(*) FROM patent_texts) / d) AS raw FROM counts
)
SELECT patent_id, year, word, raw / sqrt(sum(raw * raw) OVER (PARTITION BY patent_id)) AS weight
FROM weighted
WHERE raw > 0
