SELECT * FROM inventor_ranking_full WHERE position <= 20
