WITH waits AS (SELECT filing_date, grant_date FROM patent_facts WHERE lag_days IS NOT NULL),
calendar AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(filing_date)), max(grant_date), INTERVAL 1 MONTH))) AS month_end
    FROM waits
)
SELECT month_end, count(*) FILTER (WHERE last_day(filing_date) = month_end) AS filed_count,
    count(*) FILTER (WHERE last_day(grant_date) = month_end) AS granted_count,
    count(*) FILTER (WHERE grant_date > month_end) AS pending_count,
    avg(month_end - filing_date) FILTER (WHERE grant_date > month_end) AS mean_age_days
FROM calendar LEFT JOIN waits ON month_end BETWEEN filing_date AND last_day(grant_date)
GROUP BY month_end
