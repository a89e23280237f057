SELECT grouping(year, patent_type, country)::INTEGER AS rolled_up, year, patent_type, country,
    count(DISTINCT patent_id) AS patent_count, count(DISTINCT inventor_id) AS inventor_count
FROM grants LEFT JOIN clean_inventors USING (patent_id)
LEFT JOIN clean_locations USING (location_id)
GROUP BY CUBE (year, patent_type, country)
HAVING patent_count > 0
