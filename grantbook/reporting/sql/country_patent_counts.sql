SELECT country, count(*) AS patent_count FROM country_links GROUP BY ALL
