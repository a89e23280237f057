WITH pieces AS (SELECT *, 1 / count(*) OVER (PARTITION BY patent_id) AS piece FROM country_links),
counts AS (
    SELECT country, year, count(*) AS patent_count, sum(piece) AS fractional_count FROM pieces
    GROUP BY ALL
)
SELECT this.*,
    100 * this.fractional_count
        / (SELECT count(DISTINCT patent_id) FROM pieces WHERE year = this.year)
        AS share_pct,
    100 * (this.patent_count - last.patent_count) / last.patent_count AS growth_pct
FROM counts AS this LEFT JOIN counts AS last
    ON this.country = last.country AND this.year = last.year + 1
