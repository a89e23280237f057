SELECT position, country, patent_count AS patents,
    ((2000 * patent_count // sum(patent_count) OVER () + 1) // 2)::DOUBLE / 10 AS share_pct
FROM top_countries
WHERE position <= 10
