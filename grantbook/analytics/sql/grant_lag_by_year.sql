SELECT year, patent_type, count(*) AS patent_count, count(lag_days) AS measured_count,
    avg(lag_days) AS mean_days,
    list(lag_days ORDER BY lag_days NULLS LAST)[(measured_count + 1) // 2] AS median_days,
    list(lag_days ORDER BY lag_days NULLS LAST)[(9 * measured_count + 9) // 10] AS p90_days,
    max(lag_days) AS max_days
FROM patent_facts
GROUP BY year, patent_type
