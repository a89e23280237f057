SELECT patent_id, patent_type, year,
    CASE WHEN regexp_full_match(patent_date, '\d{4}-\d\d-\d\d')
        THEN TRY_CAST(patent_date AS DATE) END
        AS grant_date
FROM clean_patents
WHERE patent_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY patent_date, patent_type NULLS LAST) = 1
