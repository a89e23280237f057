-- One row per raw row, with the first condition that it fails; null if it passes all.
WITH cohort AS (SELECT patent_id, TRUE AS known FROM patent_years)
SELECT 'patents' AS table_name,
    CASE WHEN regexp_matches(patent_date, '^[0-9]{4}') IS NOT TRUE THEN 'unreadable_year'
        WHEN patent_date[:4] < '2015' THEN 'early_year' END AS reason
FROM nulled_patents
UNION ALL
SELECT 'abstracts', CASE WHEN known IS NULL THEN 'not_in_cohort' END
FROM nulled_abstracts LEFT JOIN cohort USING (patent_id)
UNION ALL
SELECT 'inventors', CASE WHEN known IS NULL THEN 'not_in_cohort' END
FROM nulled_inventors LEFT JOIN cohort USING (patent_id)
UNION ALL
SELECT 'locations', CASE WHEN disambig_country IS NULL THEN 'no_country' END
FROM nulled_locations
UNION ALL
SELECT 'companies',
    CASE WHEN known IS NULL THEN 'not_in_cohort'
        WHEN disambig_assignee_organization IS NULL THEN 'no_organization' END
FROM nulled_assignees LEFT JOIN cohort USING (patent_id)
UNION ALL
SELECT 'applications',
    CASE WHEN known IS NULL THEN 'not_in_cohort'
        WHEN regexp_matches(filing_date, '^[0-9]{4}') IS NOT TRUE THEN 'unreadable_year'
        WHEN filing_date[:4] < '1900' THEN 'early_year' END
FROM nulled_applications LEFT JOIN cohort USING (patent_id)
