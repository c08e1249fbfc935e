WITH aged AS (
    SELECT
        months.period_start, industry, ransomware_flag, mega_breach,
        date_diff('month', event_date, months.period_start) AS age
    FROM ${month_starts('2024-03-01')} AS months, ${stage_breaches}
)
SELECT
    period_start,
    industry,
    count(*) FILTER (age = 0) AS breach_count,
    breach_count - count(*) FILTER (age = 1) AS month_change,
    breach_count / nullif(count(*) FILTER (age = 12), 0) AS year_ratio,
    count(*) FILTER (age BETWEEN 0 AND 11) AS trailing_count,
    count(*) FILTER (age BETWEEN 0 AND 11 AND ransomware_flag) / nullif(trailing_count, 0)
        AS trailing_ransomware_share,
    count(*) FILTER (age BETWEEN 0 AND 11 AND mega_breach) / nullif(trailing_count, 0)
        AS trailing_mega_rate
FROM aged
GROUP BY period_start, industry
