SELECT own.assignee_id, min(own.name) AS name, count(DISTINCT patent_id) AS patent_count,
    count(DISTINCT patent_id) FILTER (WHERE other.assignee_id != own.assignee_id) AS co_owned_count,
    count(DISTINCT inventor_id) AS inventor_count, count(DISTINCT country) AS country_count,
    min(own.year) AS first_year, max(own.year) AS last_year
FROM company_links AS own
JOIN company_links AS other USING (patent_id)
LEFT JOIN inventor_links USING (patent_id)
LEFT JOIN country_links USING (patent_id)
GROUP BY own.assignee_id
