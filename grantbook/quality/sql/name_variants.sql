WITH mentions (entity, entity_id, name, patent_id) AS (
    SELECT 'inventor', inventor_id, name, patent_id FROM clean_inventors
    UNION SELECT 'company', assignee_id, name, patent_id FROM clean_companies
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY entity, entity_id, name) AS uses
    FROM mentions
    WHERE entity_id IS NOT NULL AND name IS NOT NULL
)
SELECT entity, entity_id, count(DISTINCT name) AS variant_count,
    count(DISTINCT patent_id) AS patent_count,
    first(name ORDER BY uses DESC, name) AS preferred_name, max(uses) AS preferred_count
FROM counted
GROUP BY ALL
