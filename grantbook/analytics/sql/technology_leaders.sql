WITH sized AS (SELECT *, count(*) OVER (PARTITION BY cpc_subclass) AS patents FROM subclass_links)
SELECT cpc_subclass,
    row_number() OVER (PARTITION BY cpc_subclass ORDER BY count(*) DESC, assignee_id) AS position,
    assignee_id, min(name) AS name, count(*) AS patent_count,
    100 * count(*) / any_value(patents) AS share_pct
FROM sized JOIN company_links USING (patent_id)
GROUP BY cpc_subclass, assignee_id
QUALIFY position <= 5
