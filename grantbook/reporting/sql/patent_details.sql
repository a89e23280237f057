SELECT patent_id, patent_title, clean_patents.year, located_mentions.name AS inventor_name, country,
    clean_companies.name AS company_name
FROM clean_patents JOIN located_mentions USING (patent_id)
LEFT JOIN clean_companies USING (patent_id)
