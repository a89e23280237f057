SELECT 'patents' AS table_name, count(*) AS row_count FROM clean_patents
UNION ALL SELECT 'applications', count(*) FROM clean_applications
UNION ALL SELECT 'inventors', count(*) FROM clean_inventors
UNION ALL SELECT 'locations', count(*) FROM clean_locations
UNION ALL SELECT 'companies', count(*) FROM clean_companies
UNION ALL SELECT 'relationships', count(*) FROM build_relationships
