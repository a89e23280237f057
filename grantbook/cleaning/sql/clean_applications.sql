SELECT patent_id, filing_date
FROM nulled_applications SEMI JOIN clean_patents USING (patent_id)
WHERE regexp_matches(filing_date, '^[0-9]{4}') AND filing_date[:4] >= '1900'
QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY line_no) = 1
