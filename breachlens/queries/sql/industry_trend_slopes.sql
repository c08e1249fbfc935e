WITH mart AS (
    SELECT * FROM ${industry_time_metrics} WHERE period_start BETWEEN '2021-03-01' AND '2024-03-01'
), grid AS (
    SELECT *, date_diff('month', DATE '2021-03-01', period_start) AS month_number
    FROM (SELECT DISTINCT industry FROM mart), ${month_starts('2024-03-01')}
)
SELECT
    industry,
    count(breach_count)::INTEGER AS active_months,
    regr_slope(coalesce(breach_count, 0), month_number) AS count_slope,
    if(active_months > 1, regr_slope(ransomware_share, month_number), NULL) AS ransomware_slope,
    if(active_months > 1, regr_slope(mega_breach_rate, month_number), NULL) AS mega_slope
FROM grid LEFT JOIN mart USING (industry, period_start)
GROUP BY industry
