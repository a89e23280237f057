SELECT patent_id, min(patent_date[:4]::INTEGER) AS year
FROM nulled_patents
WHERE patent_id IS NOT NULL AND regexp_matches(patent_date, '^[0-9]{4}')
GROUP BY patent_id
