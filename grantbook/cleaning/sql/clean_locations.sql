SELECT DISTINCT location_id, disambig_country AS country
FROM nulled_locations
WHERE disambig_country IS NOT NULL
