SELECT patent_id, inventor_id, name, country, year
FROM clean_inventors JOIN clean_locations USING (location_id) JOIN patent_years USING (patent_id)
