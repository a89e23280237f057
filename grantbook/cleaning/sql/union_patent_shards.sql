SELECT * EXCLUDE (record_no) FROM clean_delivered_patents
UNION ALL
SELECT NULL, * FROM clean_patents
