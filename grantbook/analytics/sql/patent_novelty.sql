WITH classes AS (
    SELECT DISTINCT patent_id, year, cpc_group FROM all_patent_years JOIN nulled_cpc USING (patent_id)
), combined AS (
    SELECT patent_id, year, year = min(year) OVER same_pair AS is_new,
        count(*) OVER (same_pair ORDER BY year RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
            AS later
    FROM classes AS a JOIN classes AS b USING (patent_id, year)
    WHERE a.cpc_group < b.cpc_group
    WINDOW same_pair AS (PARTITION BY a.cpc_group, b.cpc_group)
)
SELECT patent_id, year, count(is_new) AS pair_count, count(*) FILTER (is_new) AS new_pair_count,
    coalesce(sum(later) FILTER (is_new), 0)::BIGINT AS reuse_count
FROM all_patent_years LEFT JOIN combined USING (patent_id, year)
WHERE year >= 2015
GROUP BY patent_id, year
