SELECT DISTINCT patent_id, assignee_id, disambig_assignee_organization AS name, assignee_type
FROM nulled_assignees SEMI JOIN clean_patents USING (patent_id)
WHERE disambig_assignee_organization IS NOT NULL
