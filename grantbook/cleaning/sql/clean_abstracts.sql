SELECT patent_id, patent_abstract
FROM nulled_abstracts SEMI JOIN clean_patents USING (patent_id)
