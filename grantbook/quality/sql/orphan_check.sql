WITH checks (table_name, column_name, ids) AS (
    SELECT 'raw_abstracts', 'patent_id', list(patent_id) FROM nulled_abstracts
    UNION ALL SELECT 'raw_inventors', 'patent_id', list(patent_id) FROM nulled_inventors
    UNION ALL SELECT 'raw_assignees', 'patent_id', list(patent_id) FROM nulled_assignees
    UNION ALL SELECT 'raw_applications', 'patent_id', list(patent_id) FROM nulled_applications
    UNION ALL SELECT 'raw_cpc', 'patent_id', list(patent_id) FROM nulled_cpc
    UNION ALL SELECT 'raw_inventors', 'location_id', list(location_id) FROM nulled_inventors
),
targets (column_name, id) AS (
    SELECT 'patent_id', patent_id FROM nulled_patents
    UNION ALL SELECT 'location_id', location_id FROM nulled_locations
),
orphans AS (
    SELECT table_name, column_name, count(id) AS orphan_rows, count(DISTINCT id) AS orphan_values
    FROM (SELECT table_name, column_name, unnest(ids) AS id FROM checks)
    ANTI JOIN targets USING (column_name, id)
    GROUP BY ALL
)
SELECT table_name, column_name, coalesce(len(ids), 0) AS row_count,
    coalesce(len(ids) - list_count(ids), 0) AS null_rows,
    coalesce(orphan_rows, 0) AS orphan_rows, coalesce(orphan_values, 0) AS orphan_values
FROM checks LEFT JOIN orphans USING (table_name, column_name)
