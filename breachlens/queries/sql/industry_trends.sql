SELECT period_start, industry, breach_count, median_records
FROM ${industry_time_metrics}
QUALIFY dense_rank() OVER (ORDER BY industry) <= 5
ORDER BY period_start, industry
