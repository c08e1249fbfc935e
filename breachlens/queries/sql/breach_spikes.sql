WITH mart AS ${industry_time_metrics}, baselines AS (
    SELECT this.period_start, this.industry, this.breach_count, coalesce(past.breach_count, 0)
        AS earlier
    FROM (SELECT *, unnest(range(1, 13))::INTEGER AS age FROM mart) AS this
    LEFT JOIN mart AS past
        ON past.industry = this.industry AND past.period_start = this.period_start - to_months(age)
)
SELECT
    period_start, industry, breach_count,
    avg(earlier) AS baseline_mean, stddev_samp(earlier) AS baseline_stddev
FROM baselines
GROUP BY period_start, industry, breach_count
HAVING count(*) FILTER (earlier > 0) >= 6
    AND round(breach_count - baseline_mean - 3 * baseline_stddev, 9) > 0
