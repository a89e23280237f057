WITH keyed (table_name, key_value, others) AS (
    SELECT 'patents', patent_id, [patent_type, patent_date, patent_title] FROM clean_patents
    UNION ALL SELECT 'locations', location_id, [country] FROM clean_locations
    UNION ALL SELECT 'applications', patent_id, [filing_date] FROM clean_applications
)
SELECT table_name, key_value, if(key_value IS NULL, 'null_key', 'duplicate_key') AS problem,
    count(*) AS row_count, count(DISTINCT others) AS distinct_rows
FROM keyed
GROUP BY table_name, key_value
HAVING key_value IS NULL OR row_count > 1
