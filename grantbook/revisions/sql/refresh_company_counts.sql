WITH links AS (
    SELECT DISTINCT patent_id, assignee_id
    FROM nulled_assignees
    WHERE assignee_id IS NOT NULL AND disambig_assignee_organization IS NOT NULL
),
versions AS (
    SELECT patent_id, year, FALSE AS merged FROM patent_years
    UNION ALL SELECT patent_id, min(year), TRUE FROM merge_patent_revisions GROUP BY patent_id
)
SELECT assignee_id, year, count(*) FILTER (WHERE NOT merged) AS patents_before,
    count(*) FILTER (WHERE merged) AS patents_after
FROM links JOIN versions USING (patent_id)
GROUP BY ALL
