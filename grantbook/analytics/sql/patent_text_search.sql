WITH documents AS (
    SELECT patent_id, regexp_extract_all(
        translate(concat(patent_title, ' ', patent_abstract),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[\p{L}\p{Nd}]+') AS words
    FROM patent_texts
),
sized AS (
    SELECT patent_id, words, count(*) OVER () AS n, len(words) / avg(len(words))
        OVER () AS length_ratio
    FROM documents
),
hits AS (
    SELECT patent_id, n, length_ratio, count(*) AS f, count(*) OVER (PARTITION BY term) AS d
    FROM (SELECT *, unnest(words) AS term FROM sized)
    WHERE term IN ('thermal', 'sensor', 'array')
    GROUP BY patent_id, n, length_ratio, term
),
scores AS (
    SELECT patent_id,
        sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f
            / (f + 1.2 * (0.25 + 0.75 * length_ratio))) AS score
    FROM hits
    GROUP BY patent_id
)
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, patent_id) AS position, *
FROM scores
QUALIFY position <= 100
