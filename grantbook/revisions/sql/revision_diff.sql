WITH earlier AS (
    SELECT patent_id, min(year) AS year_before,
        list_sort(list([patent_type, patent_date, patent_title])) AS old_rows
    FROM clean_patents GROUP BY ALL
),
later AS (
    SELECT patent_id, min(year) AS year_after,
        list_sort(list([patent_type, patent_date, patent_title])) AS new_rows
    FROM merge_patent_revisions GROUP BY ALL
)
SELECT patent_id,
    CASE WHEN old_rows IS NULL THEN 'added' WHEN new_rows IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind,
    coalesce(len(old_rows), 0) AS rows_before, coalesce(len(new_rows), 0) AS rows_after,
    year_before, year_after
FROM earlier FULL JOIN later USING (patent_id)
WHERE patent_id IS NOT NULL AND old_rows IS DISTINCT FROM new_rows
