WITH dated AS (
    SELECT patent_id, patent_date, filing_date,
        CASE WHEN regexp_full_match(patent_date, '\d{4}-\d\d-\d\d')
            THEN TRY_CAST(patent_date AS DATE) END
            AS granted,
        CASE WHEN regexp_full_match(filing_date, '\d{4}-\d\d-\d\d')
            THEN TRY_CAST(filing_date AS DATE) END
            AS filed
    FROM clean_patents LEFT JOIN clean_applications USING (patent_id)
    WHERE patent_id IS NOT NULL
)
SELECT patent_id, 'invalid_grant_date' AS problem FROM dated WHERE granted IS NULL
UNION SELECT patent_id, 'conflicting_grant_dates' FROM dated GROUP BY 1
HAVING count(DISTINCT patent_date) > 1
UNION SELECT patent_id, 'no_filing_date' FROM dated WHERE filing_date IS NULL
UNION SELECT patent_id, 'invalid_filing_date' FROM dated
WHERE filing_date IS NOT NULL AND filed IS NULL
UNION SELECT patent_id, 'filed_after_grant' FROM dated WHERE filed > granted
