SELECT DISTINCT patent_id, inventor_id, assignee_id AS company_id
FROM clean_inventors FULL JOIN clean_companies USING (patent_id)
