SELECT
    calendar_day,
    count(*) FILTER (date_added = calendar_day) AS added_count,
    count(*) FILTER (calendar_day - date_added BETWEEN 0 AND 29) AS rolling_30d,
    count(*) FILTER (calendar_day - date_added BETWEEN 0 AND 89) AS rolling_90d,
    count(*) FILTER (calendar_day BETWEEN date_added AND due_date) AS open_count
FROM (
    SELECT unnest(generate_series(DATE '2021-03-01', DATE '2024-03-15', INTERVAL 1 DAY))::DATE
        AS calendar_day
) LEFT JOIN ${stage_kev} ON true
GROUP BY calendar_day
