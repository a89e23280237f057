SELECT DISTINCT patent_id, cpc_subclass
FROM nulled_cpc SEMI JOIN clean_patents USING (patent_id)
WHERE cpc_subclass IS NOT NULL
