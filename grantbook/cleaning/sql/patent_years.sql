SELECT patent_id, min(year) AS year
FROM clean_patents
WHERE patent_id IS NOT NULL
GROUP BY ALL
