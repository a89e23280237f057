-- The seven standard analytical queries in Spark SQL, over the stored tables.
-- Rows without an id form one group. Ties go to the smaller id, null last.

-- name: top_inventors
WITH leading_inventors AS (
    SELECT inventor_id, min(name) AS name, count(DISTINCT patent_id) AS patent_count
    FROM inventors
    GROUP BY ALL
    ORDER BY patent_count DESC, inventor_id NULLS LAST
    LIMIT 20
)
SELECT bigint(row_number() OVER (ORDER BY patent_count DESC, inventor_id NULLS LAST)) AS position, *
FROM leading_inventors;

-- name: top_companies
WITH leading_companies AS (
    SELECT assignee_id, min(name) AS name, count(DISTINCT patent_id) AS patent_count
    FROM companies
    GROUP BY ALL
    ORDER BY patent_count DESC, assignee_id NULLS LAST
    LIMIT 20
)
SELECT bigint(row_number() OVER (ORDER BY patent_count DESC, assignee_id NULLS LAST)) AS position, *
FROM leading_companies;

-- name: top_countries
WITH leading_countries AS (
    SELECT country, count(DISTINCT patent_id) AS patent_count
    FROM inventors JOIN locations USING (location_id)
    GROUP BY ALL
    ORDER BY patent_count DESC, country
    LIMIT 20
)
SELECT bigint(row_number() OVER (ORDER BY patent_count DESC, country)) AS position, *
FROM leading_countries;

-- name: yearly_grants
SELECT year, count(1) AS patents_granted
FROM patents
GROUP BY ALL
HAVING isnotnull(year)
ORDER BY year;

-- name: patent_details
SELECT patent_id, patent_title, year, inventors.name AS inventor_name, country,
       companies.name AS company_name
FROM inventors
JOIN patents USING (patent_id)
LEFT JOIN companies USING (patent_id)
JOIN locations USING (location_id);

-- name: top_inventor_per_country
WITH counts AS (
    -- One row per inventor and country, and one with null country for all of them together.
    SELECT inventor_id, country, min(name) AS name, count(DISTINCT patent_id) AS patents
    FROM inventors JOIN locations USING (location_id)
    GROUP BY GROUPING SETS ((inventor_id, country), (inventor_id))
),
homes AS (
    SELECT min_by(country, struct(-patents, country)) FILTER (WHERE isnotnull(country)) AS country,
           inventor_id, min(name) AS name, max(patents) AS patent_count
    FROM counts
    GROUP BY inventor_id
),
leaders AS (
    SELECT country, max(patent_count) AS patent_count,
           min(struct(-patent_count, isnull(inventor_id), inventor_id, name)) AS leader
    FROM homes
    GROUP BY country
    ORDER BY patent_count DESC, country
    LIMIT 20
)
SELECT bigint(row_number() OVER (ORDER BY patent_count DESC, country)) AS position,
       country, leader.inventor_id, leader.name, patent_count
FROM leaders;

-- name: inventor_ranking
-- Only the 20 rows shown are sorted. Their deciles follow from the number of all inventors.
WITH leading_inventors AS (
    SELECT inventor_id, min(name) AS name, count(DISTINCT patent_id) AS patent_count
    FROM inventors
    GROUP BY ALL
    ORDER BY patent_count DESC, inventor_id NULLS LAST
    LIMIT 20
),
placed AS (
    SELECT *,
           row_number() OVER (ORDER BY patent_count DESC, inventor_id NULLS LAST) - 1L AS ahead,
           (SELECT count(DISTINCT struct(inventor_id)) FROM inventors) AS everyone
    FROM leading_inventors
)
SELECT ahead + 1 AS position,
       bigint(rank() OVER by_count) AS rank,
       bigint(dense_rank() OVER by_count) AS dense_rank,
       1 + greatest(ahead DIV (everyone DIV 10 + 1),
                    (ahead - everyone % 10) DIV greatest(everyone DIV 10, 1)) AS decile,
       inventor_id, name, patent_count
FROM placed
WINDOW by_count AS (ORDER BY patent_count DESC)
ORDER BY position;
