SELECT (SELECT count(*) FROM clean_patents) AS total_patents,
    (SELECT count(DISTINCT inventor_id) FROM clean_inventors) AS total_inventors,
    (SELECT count(DISTINCT assignee_id) FROM clean_companies) AS total_companies
