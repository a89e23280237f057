SELECT company_id,
    row_number() OVER (PARTITION BY company_id ORDER BY count(*) DESC, inventor_id) AS position,
    inventor_id, count(*) AS patent_count,
    100 * count(*) / (SELECT count(*) FROM company_links
        WHERE assignee_id = company_id) AS share_pct
FROM build_relationships
WHERE company_id IS NOT NULL AND inventor_id IS NOT NULL
GROUP BY company_id, inventor_id
QUALIFY position <= 3
