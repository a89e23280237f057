SELECT this.* EXCLUDE (position), coalesce(last.patent_count, 0) AS previous_count,
    last.rank AS previous_rank
FROM company_year_counts AS this
LEFT JOIN company_year_counts AS last
    ON this.assignee_id = last.assignee_id AND this.year = last.year + 1
WHERE this.position <= 20
