SELECT row_number() OVER (ORDER BY count(DISTINCT patent_id) DESC,
    assignee_id NULLS LAST) AS position,
    assignee_id, min(name) AS name, count(DISTINCT patent_id) AS patent_count
FROM clean_companies
GROUP BY assignee_id
QUALIFY position <= 20
