WITH counts AS (
    SELECT inventor_id, min(name) AS name, count(DISTINCT patent_id) AS patent_count
    FROM clean_inventors
    GROUP BY ALL
)
SELECT row_number() OVER strictly AS position, rank() OVER loosely AS rank,
    dense_rank() OVER loosely AS dense_rank, ntile(10) OVER strictly AS decile, *
FROM counts
WINDOW loosely AS (ORDER BY patent_count DESC),
    strictly AS (ORDER BY patent_count DESC, inventor_id NULLS LAST)
