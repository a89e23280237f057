WITH filings AS (
    SELECT patent_id, TRY_CAST(filing_date AS DATE) AS filed
    FROM clean_applications
    WHERE regexp_full_match(filing_date, '\d{4}-\d\d-\d\d')
)
SELECT grants.*, filed AS filing_date,
    CASE WHEN filed <= grant_date THEN (grant_date - filed)::INTEGER END AS lag_days,
    (SELECT count(*) FROM inventor_links WHERE patent_id = grants.patent_id) AS inventor_count,
    (SELECT count(*) FROM company_links WHERE patent_id = grants.patent_id) AS company_count,
    (SELECT count(*) FROM country_links WHERE patent_id = grants.patent_id) AS country_count
FROM grants LEFT JOIN filings USING (patent_id)
