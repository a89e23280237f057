SELECT year, count(*) AS patents_granted FROM clean_patents GROUP BY ALL
