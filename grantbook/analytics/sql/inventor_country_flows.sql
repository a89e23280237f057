WITH homes AS (
    SELECT inventor_id, year, country
    FROM located_mentions
    WHERE inventor_id IS NOT NULL
    GROUP BY inventor_id, year, country
    QUALIFY row_number() OVER (
        PARTITION BY inventor_id, year ORDER BY count(DISTINCT patent_id) DESC, country) = 1
),
moves AS (
    SELECT year, lag(country) OVER (PARTITION BY inventor_id ORDER BY year) AS from_country,
        country AS to_country
    FROM homes
    QUALIFY from_country != to_country
)
SELECT year, from_country, to_country, count(*) AS inventor_count,
    count(*) - (
        SELECT count(*) FROM moves AS back
        WHERE (back.year, back.from_country, back.to_country)
            = (moves.year, moves.to_country, moves.from_country)
    ) AS net_count
FROM moves
GROUP BY year, from_country, to_country
