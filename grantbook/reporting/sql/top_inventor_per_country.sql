WITH homes AS (
    SELECT country, inventor_id
    FROM located_mentions
    GROUP BY country, inventor_id
    QUALIFY row_number() OVER (
        PARTITION BY inventor_id ORDER BY count(DISTINCT patent_id) DESC, country) = 1
),
totals AS (
    SELECT inventor_id, min(name) AS name, count(DISTINCT patent_id) AS patent_count
    FROM located_mentions
    GROUP BY ALL
),
leaders AS (
    SELECT country, totals.*
    FROM homes JOIN totals ON homes.inventor_id IS NOT DISTINCT FROM totals.inventor_id
    QUALIFY row_number() OVER (
        PARTITION BY country ORDER BY patent_count DESC, totals.inventor_id NULLS LAST) = 1
)
SELECT row_number() OVER (ORDER BY patent_count DESC, country) AS position, *
FROM leaders
QUALIFY position <= 20
