WITH unlocated AS (
    SELECT patent_id, inventor_id, grant_date
    FROM inventor_links JOIN grants USING (patent_id)
    ANTI JOIN located_mentions USING (patent_id, inventor_id)
),
candidates AS (
    SELECT inventor_id AS person, country, grant_date AS seen
    FROM located_mentions JOIN grants USING (patent_id)
)
SELECT patent_id, inventor_id, country, abs(grant_date - seen)::INTEGER AS gap_days
FROM unlocated LEFT JOIN candidates ON inventor_id = person AND grant_date - seen IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patent_id, inventor_id ORDER BY gap_days, seen, country) = 1
