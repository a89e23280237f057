WITH linked AS (
    SELECT DISTINCT one.inventor_id, other.inventor_id AS partner
    FROM inventor_links AS one JOIN inventor_links AS other USING (patent_id)
    WHERE one.inventor_id <> other.inventor_id
), partners AS (
    SELECT inventor_id, count(*) AS k FROM linked GROUP BY ALL
), triangles AS (
    SELECT a.inventor_id, count(*) AS closed
    FROM linked AS a
    JOIN linked AS b ON a.inventor_id = b.inventor_id AND a.partner < b.partner
    JOIN linked AS c ON c.inventor_id = a.partner AND c.partner = b.partner
    GROUP BY ALL
)
SELECT DISTINCT inventor_id, coalesce(k, 0) AS coinventor_count, coalesce(closed, 0) AS closed_pairs,
    coalesce(k * (k - 1) // 2, 0) - closed_pairs AS bridged_pairs,
    closed_pairs / nullif(k * (k - 1) // 2, 0) AS clustering
FROM inventor_links LEFT JOIN partners USING (inventor_id) LEFT JOIN triangles USING (inventor_id)
