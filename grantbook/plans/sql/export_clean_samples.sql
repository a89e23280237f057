SELECT table_name, row_count AS source_rows, least(row_count, 10000) AS sample_rows,
    0::BIGINT AS foreign_rows
FROM table_sizes
WHERE table_name IN ('patents', 'inventors', 'companies', 'locations')
