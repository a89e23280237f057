-- The cosine of every patent with every patent of an earlier year that shares a weighted word.
SELECT a.patent_id, b.patent_id AS earlier_id, sum(a.weight * b.weight) AS similarity
FROM word_weights AS a JOIN word_weights AS b ON a.word = b.word AND b.year < a.year
GROUP BY ALL
