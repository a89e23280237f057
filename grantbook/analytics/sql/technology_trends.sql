WITH dated AS (
    SELECT *, count(DISTINCT patent_id) OVER (PARTITION BY year) AS classified
    FROM subclass_links JOIN patent_years USING (patent_id)
),
counts AS (
    SELECT cpc_subclass, year, count(*) AS patent_count, 100 * count(*) / classified AS share_pct
    FROM dated
    GROUP BY cpc_subclass, year, classified
)
SELECT this.*, 100 * (this.patent_count - last.patent_count) / last.patent_count AS growth_pct
FROM counts AS this
LEFT JOIN counts AS last ON this.cpc_subclass = last.cpc_subclass AND this.year = last.year + 1
