WITH busiest AS (
    SELECT location_id FROM clean_inventors WHERE location_id IS NOT NULL
    GROUP BY ALL ORDER BY count(*) DESC, location_id LIMIT 1
)
SELECT location_id, mention.patent_id, mention.inventor_id, name, company_id
FROM clean_inventors AS mention
JOIN busiest USING (location_id)
JOIN build_relationships AS link
    ON mention.patent_id = link.patent_id AND mention.inventor_id IS NOT DISTINCT FROM link.inventor_id
