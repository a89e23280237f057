SELECT year,
    CASE WHEN regexp_full_match(patent_date, '\d{4}-\d\d-\d\d')
        THEN date_trunc('week', TRY_CAST(patent_date AS DATE))::DATE END AS week_start,
    count(*) AS patents_granted
FROM clean_patents
GROUP BY ALL
