WITH terms AS (
    SELECT patent_id, patent_years.year, unnest(regexp_extract_all(
        translate(patent_title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[\p{L}\p{Nd}]+')) AS term
    FROM clean_patents JOIN patent_years USING (patent_id)
),
counts AS (SELECT year, term, count(DISTINCT patent_id) AS patent_count FROM terms GROUP BY ALL),
compared AS (
    SELECT this.*, coalesce(last.patent_count, 0) AS previous_count,
        (this.patent_count + 1) / (previous_count + 1) AS growth
    FROM counts AS this LEFT JOIN counts AS last
        ON this.term = last.term AND this.year = last.year + 1
    WHERE this.patent_count >= 5 AND this.year - 1 IN (SELECT year FROM patent_years)
)
SELECT year, row_number() OVER (PARTITION BY year ORDER BY growth DESC, term) AS position,
    * EXCLUDE (year)
FROM compared
QUALIFY position <= 20
