SELECT DISTINCT patent_id, inventor_id, year
FROM clean_inventors JOIN patent_years USING (patent_id)
WHERE inventor_id IS NOT NULL
