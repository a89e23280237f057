SELECT patent_id, assignee_id, year, min(name) AS name
FROM clean_companies JOIN patent_years USING (patent_id)
WHERE assignee_id IS NOT NULL
GROUP BY ALL
