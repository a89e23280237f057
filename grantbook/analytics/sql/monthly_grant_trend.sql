WITH dated AS (
    SELECT patent_type AS kind, date_trunc('month', grant_date) AS month
    FROM grants
    WHERE grant_date IS NOT NULL
),
calendar AS (
    SELECT kind AS patent_type,
        unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month_start
    FROM dated
    GROUP BY kind
),
counts AS (
    SELECT patent_type, month_start, count(month) AS patent_count
    FROM calendar LEFT JOIN dated ON kind IS NOT DISTINCT FROM patent_type AND month = month_start
    GROUP BY ALL
)
SELECT *, (sum(patent_count) OVER (so_far ROWS 11 PRECEDING))::BIGINT AS trailing_12,
    (sum(patent_count) OVER so_far)::BIGINT AS running_total
FROM counts
WINDOW so_far AS (PARTITION BY patent_type ORDER BY month_start)
