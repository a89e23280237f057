SELECT *, TRY_CAST(patent_date[:4] AS INTEGER) AS year
FROM scan_tsv_files
WHERE regexp_matches(patent_date, '^[0-9]{4}') AND year >= 2015
