WITH fields AS (
    SELECT 'raw_patents' AS table_name, *
    FROM raw_patents UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_abstracts', *
    FROM raw_abstracts UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_inventors', *
    FROM raw_inventors UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_locations', *
    FROM raw_locations UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_assignees', *
    FROM raw_assignees UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_applications', column_name, field
    FROM raw_applications
        UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
)
SELECT table_name, column_name, coalesce(field, '(null)') AS spelling, count(*) AS row_count
FROM fields
WHERE field IS NULL OR field IN (SELECT spelling FROM missing_spellings)
GROUP BY ALL
