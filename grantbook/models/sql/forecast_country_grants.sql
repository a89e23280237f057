WITH span AS (
    SELECT DISTINCT country, unnest(generate_series(2015, 2025)) AS year
    FROM country_links
    WHERE country_links.year <= 2025
),
lines AS (
    SELECT country, regr_slope(coalesce(patent_count, 0), year) AS rise,
        regr_intercept(coalesce(patent_count, 0), year) AS intercept
    FROM span LEFT JOIN country_yearly_trends USING (country, year)
    GROUP BY country
)
SELECT country, year, round(rise, 6) + 0.0 AS slope,
    round(greatest(intercept + rise * year, 0), 6) AS forecast
FROM (SELECT *, unnest([2026, 2027, 2028]) AS year FROM lines)
