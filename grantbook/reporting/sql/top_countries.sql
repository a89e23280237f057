SELECT row_number() OVER (ORDER BY patent_count DESC, country) AS position, *
FROM country_patent_counts
QUALIFY position <= 20
