WITH people AS (
    SELECT patent_id, list({inventor_id: inventor_id, name: name, country: country}
        ORDER BY inventor_id NULLS FIRST, name NULLS FIRST, country NULLS FIRST) AS items
    FROM (
        SELECT DISTINCT patent_id, inventor_id, name, country
        FROM clean_inventors LEFT JOIN clean_locations USING (location_id)
    )
    GROUP BY patent_id
),
owners AS (
    SELECT patent_id,
        list({assignee_id: assignee_id, name: name} ORDER BY assignee_id NULLS FIRST, name) AS items
    FROM (SELECT DISTINCT patent_id, assignee_id, name FROM clean_companies)
    GROUP BY patent_id
)
SELECT patent_texts.*, coalesce(people.items, []) AS inventors,
    coalesce(owners.items, []) AS companies
FROM patent_texts LEFT JOIN people USING (patent_id) LEFT JOIN owners USING (patent_id)
