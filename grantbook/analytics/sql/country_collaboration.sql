WITH sized AS (SELECT * FROM country_links JOIN country_patent_counts USING (country))
SELECT a.country AS country_a, b.country AS country_b, count(*) AS shared_patents,
    a.patent_count AS patents_a, b.patent_count AS patents_b,
    shared_patents / (patents_a + patents_b - shared_patents) AS jaccard
FROM sized AS a JOIN sized AS b ON a.patent_id = b.patent_id AND a.country < b.country
GROUP BY country_a, country_b, patents_a, patents_b
