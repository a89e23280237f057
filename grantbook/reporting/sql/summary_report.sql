SELECT *,
    (SELECT coalesce(list({rank: position, name: name, patents: patent_count} ORDER BY position),
        [])
        FROM top_inventors WHERE position <= 10) AS top_inventors,
    (SELECT coalesce(list({rank: position, name: name, patents: patent_count} ORDER BY position),
        [])
        FROM top_companies WHERE position <= 10) AS top_companies,
    (SELECT coalesce(list({rank: position, country: country, patents: patent_count}
        ORDER BY position), [])
        FROM top_countries WHERE position <= 10) AS top_countries
FROM summary_totals
