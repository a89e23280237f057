WITH keyed AS (
    SELECT entity_id AS id, array_to_string([
        word FOR word IN regexp_extract_all(
            translate(preferred_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[\p{L}\p{Nd}]+')
        IF word NOT IN ('inc', 'corp', 'corporation', 'co', 'ltd', 'llc', 'gmbh', 'ag', 'kk')
    ], '') AS text
    FROM name_variants
    WHERE entity = 'company' AND text != ''
),
shortened AS (
    SELECT id, text, place, substr(text, 1, place - 1) || substr(text, place + 1) AS rest
    FROM (SELECT *, unnest(generate_series(1, length(text))) AS place FROM keyed)
),
close AS (
    SELECT a.id AS a, b.id AS b, a.text != b.text AS differ
    FROM shortened AS a JOIN shortened AS b USING (place, rest)
    UNION ALL
    SELECT a.id, b.id, TRUE FROM shortened AS a JOIN keyed AS b ON a.rest = b.text
)
SELECT DISTINCT least(a, b) AS assignee_a, greatest(a, b) AS assignee_b, differ::INTEGER AS distance
FROM close
WHERE a != b
