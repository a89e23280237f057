SELECT country, cpc_subclass, count(*) AS patent_count,
    (count(*) / sum(count(*)) OVER (PARTITION BY country))
        / (sum(count(*)) OVER (PARTITION BY cpc_subclass) / sum(count(*)) OVER ()) AS advantage
FROM country_links JOIN subclass_links USING (patent_id)
GROUP BY country, cpc_subclass
