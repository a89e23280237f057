WITH stored AS (
    SELECT * FROM table_sizes
    UNION ALL SELECT 'abstracts', count(*) FROM clean_abstracts
)
SELECT table_name, 'stored' AS stage, row_count FROM stored
UNION ALL
SELECT table_name, unnest(['read', 'filtered']),
    unnest([count(screened_rows.table_name), count(screened_rows.table_name) - count(reason)])
FROM stored LEFT JOIN screened_rows USING (table_name)
WHERE table_name != 'relationships'
GROUP BY table_name
