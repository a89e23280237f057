WITH headers AS (SELECT file_id, fields AS header FROM delivered_records WHERE record_no = 0),
files AS (
    SELECT file_id, header, count(fields) > 0 AS well_quoted,
        [name FOR name IN ['patent_date', 'patent_id', 'patent_title', 'patent_type']
            IF NOT list_contains(header, name)] AS absent,
        count(*) FILTER (WHERE record_no > 0) AS records,
        count(*) FILTER (WHERE record_no > 0 AND len(fields) != len(header)) AS ragged
    FROM patent_files LEFT JOIN delivered_records USING (file_id) LEFT JOIN headers USING (file_id)
    GROUP BY file_id, header
)
SELECT file_id,
    CASE WHEN NOT well_quoted THEN 'bad_quoting' WHEN header IS NULL THEN 'empty'
        WHEN len(absent) > 0 THEN 'missing_column' ELSE 'ok' END AS status,
    CASE WHEN status = 'missing_column' THEN array_to_string(absent, ',') END AS missing_columns,
    CASE WHEN status = 'ok' THEN records END AS record_count,
    CASE WHEN status = 'ok' THEN ragged END AS ragged_count
FROM files
