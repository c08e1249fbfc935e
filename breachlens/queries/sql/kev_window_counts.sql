SELECT
    period_start,
    count(*) FILTER (date_added - period_start BETWEEN 0 AND 29) AS forward_30d,
    count(*) FILTER (date_added - period_start BETWEEN 0 AND 89) AS forward_90d,
    count(*) FILTER (period_start - date_added BETWEEN 1 AND 30) AS trailing_30d,
    count(*) FILTER (period_start - date_added BETWEEN 1 AND 90) AS trailing_90d
FROM ${month_starts('2024-03-01')} LEFT JOIN ${stage_kev} ON true
GROUP BY period_start
