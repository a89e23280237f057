WITH active AS (
    SELECT DISTINCT inventor_id, year, min(year) OVER (PARTITION BY inventor_id) AS debut_year
    FROM nulled_inventors JOIN all_patent_years USING (patent_id)
    WHERE inventor_id IS NOT NULL
), calendar AS (
    SELECT debut_year, count(DISTINCT inventor_id) AS newcomers,
        unnest(generate_series(debut_year, (SELECT max(year) FROM active))) AS year
    FROM active
    WHERE debut_year >= 2015
    GROUP BY debut_year
)
SELECT debut_year, year - debut_year AS years_later, count(inventor_id) AS inventor_count,
    100 * inventor_count / newcomers AS retained_pct, false AS censored
FROM calendar LEFT JOIN active USING (debut_year, year)
GROUP BY debut_year, year, newcomers
