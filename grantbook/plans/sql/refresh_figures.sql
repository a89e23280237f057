SELECT 'table' AS section, table_name AS item, row_count AS amount FROM table_sizes
UNION ALL
SELECT 'summary', * FROM summary_totals UNPIVOT (amount FOR item IN (COLUMNS(*)))
UNION ALL
SELECT report, coalesce(country, year::VARCHAR, position::VARCHAR), patents FROM publish_reports
