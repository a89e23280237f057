-- The cosine of every two sizeable companies that share a technology group.
WITH links AS (
    SELECT DISTINCT assignee_id, patent_id, cpc_group
    FROM company_links JOIN nulled_cpc USING (patent_id)
    WHERE cpc_group IS NOT NULL
    QUALIFY count(DISTINCT patent_id) OVER (PARTITION BY assignee_id) >= 10
),
vectors AS (
    SELECT assignee_id, cpc_group,
        count(*) / sqrt(sum(count(*) ** 2) OVER (PARTITION BY assignee_id)) AS weight
    FROM links
    GROUP BY assignee_id, cpc_group
)
SELECT a.assignee_id, b.assignee_id AS rival_id, sum(a.weight * b.weight) AS similarity
FROM vectors AS a JOIN vectors AS b ON a.cpc_group = b.cpc_group AND a.assignee_id != b.assignee_id
GROUP BY ALL
