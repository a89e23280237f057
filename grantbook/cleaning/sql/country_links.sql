SELECT DISTINCT patent_id, country, year FROM located_mentions
