WITH sized AS (SELECT *, count(*) OVER (PARTITION BY patent_id) AS team FROM inventor_links)
SELECT a.inventor_id AS inventor_a, b.inventor_id AS inventor_b, count(*) AS shared_patents,
    sum(1 / (a.team - 1)) AS strength, min(a.year) AS first_year
FROM sized AS a JOIN sized AS b ON a.patent_id = b.patent_id AND a.inventor_id < b.inventor_id
GROUP BY ALL
