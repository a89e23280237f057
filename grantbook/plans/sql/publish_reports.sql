SELECT 'top_inventors' AS report, position, name, NULL::VARCHAR AS country, NULL::INTEGER AS year,
    patent_count AS patents
FROM top_inventors WHERE position <= 10
UNION ALL
SELECT 'top_companies', position, name, NULL, NULL, patent_count FROM top_companies
WHERE position <= 10
UNION ALL
SELECT 'country_trends', position, NULL, country, NULL, patent_count FROM top_countries
UNION ALL
SELECT 'yearly_trends', row_number() OVER (ORDER BY year), NULL, NULL, year, patents_granted
FROM yearly_grants
