WITH named AS (
    SELECT *, regexp_replace(
        concat(disambig_inventor_name_first, ' ', disambig_inventor_name_last),
        '^[\x09-\x0d\x1c-\x1f\x85\p{Z}]+|[\x09-\x0d\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS full_name
    FROM nulled_inventors SEMI JOIN clean_patents USING (patent_id)
)
SELECT DISTINCT patent_id, inventor_id,
    CASE WHEN full_name NOT IN (SELECT spelling FROM missing_spellings) THEN full_name END AS name,
    location_id
FROM named
