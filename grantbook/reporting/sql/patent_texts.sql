SELECT patent_id, min(year) AS year, min(patent_title) AS patent_title,
    min(patent_abstract) AS patent_abstract
FROM clean_patents LEFT JOIN clean_abstracts USING (patent_id)
WHERE patent_id IS NOT NULL
GROUP BY ALL
