-- The figures of a full refresh whose patent file holds the merged rows.
WITH nulled_patents AS (SELECT * EXCLUDE (year) FROM merge_patent_revisions)
SELECT * FROM ({refresh_figures})
