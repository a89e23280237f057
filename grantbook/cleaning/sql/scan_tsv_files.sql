WITH picked AS (
    SELECT record.file_id, record.record_no,
        record.fields[list_position(header.fields, 'patent_id')] AS patent_id,
        record.fields[list_position(header.fields, 'patent_type')] AS patent_type,
        record.fields[list_position(header.fields, 'patent_date')] AS patent_date,
        record.fields[list_position(header.fields, 'patent_title')] AS patent_title
    FROM delivered_records AS record JOIN delivered_records AS header USING (file_id)
    WHERE record.record_no > 0 AND header.record_no = 0
        AND list_has_all(header.fields, ['patent_id', 'patent_type', 'patent_date', 'patent_title'])
)
SELECT file_id, record_no,
    CASE WHEN NOT list_contains(spellings, COLUMNS('^patent_')) THEN COLUMNS('^patent_') END
FROM picked, (SELECT list(spelling) AS spellings FROM missing_spellings)
