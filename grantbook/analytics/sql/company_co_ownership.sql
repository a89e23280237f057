WITH sized AS (SELECT *, count(*) OVER (PARTITION BY assignee_id) AS patents FROM company_links)
SELECT a.assignee_id AS assignee_a, b.assignee_id AS assignee_b, count(*) AS shared_patents,
    100 * count(*) / any_value(a.patents) AS share_a_pct,
    100 * count(*) / any_value(b.patents) AS share_b_pct,
    min(a.year) AS first_year, max(a.year) AS last_year
FROM sized AS a JOIN sized AS b ON a.patent_id = b.patent_id AND a.assignee_id < b.assignee_id
GROUP BY assignee_a, assignee_b
