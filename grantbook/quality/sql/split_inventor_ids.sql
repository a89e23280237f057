WITH people AS (
    SELECT inventor_id, list(DISTINCT patent_id) AS patents,
        list_distinct(list(assignee_id)) AS owners,
        list_distinct(list(translate(
            clean_inventors.name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                'abcdefghijklmnopqrstuvwxyz'))) AS names
    FROM clean_inventors LEFT JOIN clean_companies USING (patent_id)
    GROUP BY inventor_id
),
named AS (SELECT *, unnest(names) AS name FROM people)
SELECT a.inventor_id AS inventor_a, b.inventor_id AS inventor_b, count(*) AS shared_names,
    len(list_intersect(a.owners, b.owners)) AS shared_companies
FROM named AS a JOIN named AS b ON a.name = b.name AND a.inventor_id < b.inventor_id
WHERE list_has_any(a.owners, b.owners) AND NOT list_has_any(a.patents, b.patents)
GROUP BY ALL
