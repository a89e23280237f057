WITH sole_owners AS (SELECT * FROM company_links QUALIFY count(*)
    OVER (PARTITION BY patent_id) = 1),
steps AS (
    SELECT inventor_id, grant_date, assignee_id AS to_company,
        lag(assignee_id)
            OVER (PARTITION BY inventor_id ORDER BY grant_date, patent_id) AS from_company
    FROM inventor_links JOIN sole_owners USING (patent_id) JOIN grants USING (patent_id)
    WHERE grant_date IS NOT NULL
)
SELECT from_company, to_company, count(*) AS move_count,
    count(DISTINCT inventor_id) AS inventor_count,
    min(grant_date) AS first_move, max(grant_date) AS last_move
FROM steps
WHERE from_company != to_company
GROUP BY ALL
