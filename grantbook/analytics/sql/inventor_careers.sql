WITH active AS (SELECT DISTINCT inventor_id, year FROM inventor_links),
streaks AS (
    SELECT inventor_id, later.year - start.year + 1 AS length
    FROM active AS start JOIN active AS later USING (inventor_id)
    WHERE later.year >= start.year
    QUALIFY length = row_number() OVER (PARTITION BY inventor_id, start.year ORDER BY later.year)
)
SELECT own.inventor_id, count(DISTINCT patent_id) AS patent_count, min(own.year) AS first_year,
    max(own.year) AS last_year, count(DISTINCT own.year) AS active_years,
    (SELECT max(length) FROM streaks WHERE inventor_id = own.inventor_id)::BIGINT AS longest_streak,
    count(DISTINCT assignee_id) AS company_count,
    count(DISTINCT other.inventor_id) - 1 AS coinventor_count
FROM inventor_links AS own
JOIN inventor_links AS other USING (patent_id)
LEFT JOIN company_links USING (patent_id)
GROUP BY own.inventor_id
