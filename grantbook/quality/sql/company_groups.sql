WITH RECURSIVE reach (assignee_id, other) AS (
    SELECT assignee_id, assignee_id FROM company_links
    UNION
    SELECT assignee_id, if(other = assignee_a, assignee_b, assignee_a)
    FROM reach JOIN company_name_matches ON other IN (assignee_a, assignee_b)
),
members AS (SELECT assignee_id, min(other) AS group_id FROM reach GROUP BY ALL)
SELECT DISTINCT assignee_id, count(*) OVER (PARTITION BY assignee_id) AS patent_count, group_id,
    count(DISTINCT patent_id) OVER (PARTITION BY group_id) AS group_patents
FROM members JOIN company_links USING (assignee_id)
