SELECT period_start, industry, ransomware_share
FROM ${industry_time_metrics}
ORDER BY period_start, industry
