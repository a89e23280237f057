WITH winners AS (
    SELECT * FROM usable_revisions
    QUALIFY row_number()
        OVER (PARTITION BY patent_id ORDER BY revised_at DESC, revision_id DESC) = 1
)
SELECT *, NULL::BIGINT AS revision_id FROM clean_patents ANTI JOIN winners USING (patent_id)
UNION ALL
SELECT patent_id, patent_type, patent_date, patent_title,
    TRY_CAST(patent_date[:4] AS INTEGER) AS year, revision_id
FROM winners
WHERE revision_kind = 'upsert' AND regexp_matches(patent_date, '^[0-9]{4}') AND year >= 2015
