WITH copies AS (
    SELECT unnest(['patent', 'inventor', 'company']) AS lookup_by,
        unnest([patent_id, inventor_id, company_id]) AS id, *
    FROM build_relationships
),
busiest AS (
    SELECT lookup_by, id
    FROM copies
    WHERE id IS NOT NULL
    GROUP BY lookup_by, id
    QUALIFY row_number() OVER (PARTITION BY lookup_by ORDER BY count(*) DESC, id) = 1
)
SELECT * EXCLUDE (id) FROM copies SEMI JOIN busiest USING (lookup_by, id)
