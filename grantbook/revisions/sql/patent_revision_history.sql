WITH changes AS (
    SELECT *, [revision_kind, patent_type, patent_date, patent_title] AS state
    FROM usable_revisions
    QUALIFY state IS DISTINCT FROM lag(state)
        OVER (PARTITION BY patent_id ORDER BY revised_at, revision_id)
)
SELECT patent_id, row_number() OVER in_order AS version_no, revision_id, revision_kind, patent_type,
    patent_date, patent_title, revised_at AS valid_from, lead(revised_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY patent_id ORDER BY revised_at, revision_id)
