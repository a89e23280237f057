SELECT year, inventor_count AS team_size, count(*) AS patent_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY year) AS share_pct,
    count(*) FILTER (WHERE country_count >= 2) AS international_count,
    count(*) FILTER (WHERE company_count = 0) AS unowned_count
FROM patent_facts
GROUP BY year, inventor_count
