SELECT table_name, reason, count(*) AS row_count FROM screened_rows WHERE reason IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT table_name, 'repeat', max(row_count) - min(row_count) AS surplus
FROM row_count_audit
WHERE stage != 'read'
GROUP BY table_name
HAVING surplus > 0
