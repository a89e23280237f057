WITH gaps AS (
    SELECT year, sum(abs(a.patent_count - b.patent_count)) AS all_gaps
    FROM company_year_counts AS a JOIN company_year_counts AS b USING (year)
    GROUP BY year
)
SELECT year, count(*) AS company_count, sum(patent_count)::BIGINT AS link_count,
    sum(patent_count) FILTER (WHERE position <= 10) / link_count AS top10_share,
    sum(patent_count ** 2) / link_count ** 2 AS hhi,
    any_value(all_gaps) / (2 * company_count * link_count) AS gini
FROM company_year_counts JOIN gaps USING (year)
GROUP BY year
