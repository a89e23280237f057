SELECT DISTINCT revision_id, revised_at, revision_kind, patent_id,
    CASE WHEN revision_kind = 'upsert' THEN COLUMNS('^patent_(type|date|title)') END
FROM nulled_patent_revisions
WHERE patent_id IS NOT NULL AND revised_at IS NOT NULL AND revision_kind IN ('upsert', 'withdraw')
