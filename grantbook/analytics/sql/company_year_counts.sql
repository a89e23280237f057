SELECT year, assignee_id, min(name) AS name, count(*) AS patent_count,
    rank() OVER (PARTITION BY year ORDER BY count(*) DESC) AS rank,
    row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, assignee_id) AS position
FROM company_links
GROUP BY year, assignee_id
