SELECT position, inventor_id, name, patent_count FROM inventor_ranking
