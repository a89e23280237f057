WITH results (query_name, amounts) AS (
    SELECT 'top_inventors', list(patent_count) FROM top_inventors
    UNION ALL SELECT 'top_companies', list(patent_count) FROM top_companies
    UNION ALL SELECT 'top_countries', list(patent_count) FROM top_countries
    UNION ALL SELECT 'yearly_grants', list(patents_granted) FROM yearly_grants
    UNION ALL SELECT 'patent_details', list(year) FROM patent_details
    UNION ALL SELECT 'top_inventor_per_country', list(patent_count) FROM top_inventor_per_country
    UNION ALL SELECT 'inventor_ranking', list(patent_count) FROM inventor_ranking
)
SELECT query_name, coalesce(len(amounts), 0) AS row_count,
    coalesce(list_sum(amounts), 0)::BIGINT AS value_sum, list_max(amounts) AS value_max
FROM results
