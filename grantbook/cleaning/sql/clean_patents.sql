SELECT patent_id, patent_type, patent_date, patent_title,
    TRY_CAST(patent_date[:4] AS INTEGER) AS year
FROM nulled_patents
WHERE regexp_matches(patent_date, '^[0-9]{4}') AND year >= 2015
